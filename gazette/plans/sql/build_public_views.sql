-- uses: public_distributions
WITH paths AS (
    SELECT kind, topic, label, place::INT AS position, d.download_url,
        CASE WHEN regexp_full_match(d.download_url, 'https?://[^/@?#\s]+/\S*')
            THEN regexp_extract(d.download_url, '//[^/]+([^?#]*)', 1) END AS path
    FROM public_distributions WHERE lower(d.format) = 'parquet'
), named AS (
    SELECT * EXCLUDE (path), CASE WHEN regexp_full_match(path, '([^%]|%[0-9A-Fa-f]{2})*') THEN
        replace(regexp_replace(string_split(try(url_decode(path)), '/')[-1], '\.parquet$', ''), '.', '_')
    END AS view_name
    FROM paths
)
SELECT *, CASE
    WHEN view_name IS NULL THEN 'bad_url'
    WHEN NOT regexp_full_match(view_name, '[A-Za-z_][A-Za-z0-9_]*') THEN 'bad_name'
    WHEN count(*) OVER (PARTITION BY lower(view_name)) > 1 THEN 'duplicate'
    ELSE 'ok'
END AS status
FROM named
