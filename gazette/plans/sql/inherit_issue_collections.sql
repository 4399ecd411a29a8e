-- uses: sheet_resources
SELECT
    topic, label, attribute_source,
    coalesce(array_to_string([coalesce(a.name, '') FOR a IN attributes], '|'), '') AS attribute_names,
    coalesce(array_to_string([coalesce(a.data_type, '') FOR a IN attributes], '|'), '') AS attribute_types,
    coverage_source,
    coalesce(array_to_string(
        [concat(p.start_date, '/', p.end_date, '/', p.reference_date) FOR p IN temporal_coverage], '|'), '') AS periods,
    contact_point.email AS contact_email,
    coalesce(array_to_string([coalesce(k, '') FOR k IN keywords], '|'), '') AS keywords,
    coalesce(array_to_string([coalesce(t, '') FOR t IN themes], '|'), '') AS themes
FROM sheet_resources
WHERE kind = 'I'
