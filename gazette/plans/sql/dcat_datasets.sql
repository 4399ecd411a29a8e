-- uses: public_entries, settings
SELECT
    kind, topic, label, replace(identifier, '.', '-') || '@' || setting['organization'] AS export_id,
    resource_uri, title, description, issued, modified, creator.name AS creator_name,
    CASE
        WHEN regexp_matches(contact_point.name, '\S') THEN contact_point.name
        WHEN regexp_matches(contact_point.organization_unit, '\S') THEN contact_point.organization_unit
        ELSE creator.name
    END AS contact_name,
    contact_point.email AS contact_email,
    if(regexp_matches(landing_page, '\S'), landing_page, NULL) AS landing_page,
    if(regexp_matches(accrual_periodicity.uri, '\S'), accrual_periodicity.uri, NULL) AS frequency_uri,
    setting['publisherUri'] AS publisher_uri,
    coalesce(array_to_string(list_sort([t.uri FOR t IN themes IF t.uri IS NOT NULL]), '|'), '') AS theme_uris,
    coalesce(array_to_string(list_sort([k FOR k IN keywords IF regexp_matches(k, '\S')]), '|'), '') AS keywords,
    coalesce(array_to_string([
        concat(coalesce(p.reference_date, p.start_date), '/', coalesce(p.reference_date, p.end_date))
        FOR p IN temporal_coverage
    ], '|'), '') AS periods
FROM public_entries, settings
