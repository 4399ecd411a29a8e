-- uses: public_distributions, settings
WITH formats (format, media_type) AS (VALUES
    ('csv', 'text/csv'),
    ('xlsx', 'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet'),
    ('parquet', 'application/vnd.apache.parquet')
)
SELECT
    kind, topic, label,
    row_number() OVER (PARTITION BY kind, topic, label ORDER BY d.distribution_uri NULLS FIRST, place)::INT AS position,
    d.distribution_uri, d.access_url, d.download_url, title, issued, modified,
    setting['license'] AS license_uri, setting['language'] AS language_uri,
    setting['fileTypeBase'] || upper(f.format) AS format_uri,
    setting['mediaTypeBase'] || f.media_type AS media_type_uri
FROM public_distributions LEFT JOIN formats f ON f.format = d.format, settings
