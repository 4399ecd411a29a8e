-- uses: resource_addresses, delivery_files
SELECT kind, topic, label, position::INT AS position, d.format, d.distribution_uri, d.access_url, d.download_url
FROM (SELECT *, unnest(distributions) AS d, generate_subscripts(distributions, 1) AS position FROM catalog_entries)
ANTI JOIN fed_resources USING (kind, topic, label)
WHERE kind IN ('D', 'I')
UNION
SELECT
    kind, topic, label, list_position(['csv', 'xlsx', 'parquet'], format), format,
    resource_uri || '/distribution/' || format, landing_page,
    coalesce(url, setting['downloadBase'] || '/' || replace(replace(url_encode(new_name), '%2A', '*'), '~', '%7E'))
FROM delivery_files
JOIN fed_resources USING (kind, topic, label)
JOIN resource_addresses USING (kind, topic, label), settings
