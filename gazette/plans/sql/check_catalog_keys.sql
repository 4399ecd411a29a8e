-- uses: dcat_datasets, build_public_views
SELECT rule, key_value, count(*) AS occurrences
FROM (
    SELECT 'identifier' AS rule, identifier AS key_value FROM catalog_entries
    UNION ALL SELECT 'export_id', export_id FROM dcat_datasets
    UNION ALL SELECT 'uri', setting['catalogUri'] FROM settings
    UNION ALL SELECT 'uri', resource_uri FROM public_entries
    UNION ALL SELECT 'uri', d.distribution_uri FROM public_distributions
    UNION ALL SELECT 'view_name', lower(view_name) FROM build_public_views WHERE status IN ('ok', 'duplicate')
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
