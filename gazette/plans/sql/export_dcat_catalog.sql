-- uses: check_catalog_keys, check_dcat_fields
WITH uris AS (
    SELECT kind, topic, label, resource_uri AS uri FROM public_entries
    UNION ALL SELECT kind, topic, label, d.distribution_uri FROM public_distributions
), held_back AS (
    SELECT kind, topic, label FROM check_dcat_fields
    UNION SELECT kind, topic, label FROM uris JOIN check_catalog_keys ON rule = 'uri' AND key_value = uri
    UNION SELECT kind, topic, label
    FROM dcat_datasets JOIN check_catalog_keys ON rule = 'export_id' AND key_value = export_id
)
SELECT
    row_number() OVER (ORDER BY e.identifier) AS position, e.resource_uri, export_id, e.title,
    coalesce(len([t FOR t IN e.themes IF t.uri IS NOT NULL]), 0)::INT AS theme_count,
    coalesce(len([k FOR k IN e.keywords IF regexp_matches(k, '\S')]), 0)::INT AS keyword_count,
    coalesce(len(e.temporal_coverage), 0)::INT AS period_count,
    len(e.distributions)::INT AS distribution_count
FROM public_entries e JOIN dcat_datasets USING (kind, topic, label) ANTI JOIN held_back USING (kind, topic, label)
