-- uses: public_entries
WITH entries AS (
    SELECT *, list_concat(
        [resource_uri, creator.office_uri],
        flatten([[d.distribution_uri, d.access_url, d.download_url] FOR d IN distributions]),
        [t.uri FOR t IN themes IF t.uri IS NOT NULL],
        [a FOR a IN [landing_page, contact_point.url, accrual_periodicity.uri] IF regexp_matches(a, '\S')]
    ) AS addresses
    FROM public_entries
)
SELECT kind, topic, label, rule
FROM entries, unnest([
    if(regexp_matches(title, '\S'), NULL, 'title'),
    if(regexp_matches(description, '\S'), NULL, 'description'),
    if(regexp_full_match(identifier, '[A-Za-z0-9_.-]+'), NULL, 'export_id'),
    if(regexp_matches(creator.name, '\S'), NULL, 'creator'),
    if(regexp_matches(concat(creator.name, contact_point.name, contact_point.organization_unit), '\S'),
        NULL, 'contact_name'),
    if(regexp_full_match(contact_point.email, 'mailto:[^\s@]+@[^\s@]+'), NULL, 'contact_email'),
    if(len(distributions) > 0, NULL, 'no_distribution'),
    if(issued IS NULL OR modified IS NULL, 'dates_missing', NULL),
    if(issued > modified, 'date_order', NULL),
    ['period' FOR p IN temporal_coverage
        IF p.reference_date IS NULL AND (p.start_date IS NULL AND p.end_date IS NULL OR p.start_date > p.end_date)][1],
    ['uri' FOR a IN addresses IF regexp_full_match(a, 'mailto:[^\s@]+@[^\s@]+|https?://[^\s/]+\S*') IS NOT TRUE][1]
]) AS broken (rule)
WHERE rule IS NOT NULL
