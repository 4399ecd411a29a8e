WITH links AS (
    SELECT kind, topic, label, regexp_extract(regexp_extract(d.download_url, '^[^?#]*'), '/([^/]*)$', 1) AS segment
    FROM (SELECT *, unnest(distributions) AS d FROM catalog_entries)
    WHERE d.format IN ('csv', 'xlsx', 'parquet')
),
claims AS (
    SELECT DISTINCT try(url_decode(replace(segment, '+', ' '))) AS file_name, kind, topic, label
    FROM links
    WHERE regexp_full_match(segment, '([^%]|%[0-9A-Fa-f]{2})+')
)
SELECT *, count(*) OVER (PARTITION BY file_name) AS resources
FROM claims
WHERE file_name IS NOT NULL
QUALIFY resources > 1
