-- uses: delivery_files
WITH segments AS (
    SELECT *, regexp_extract(regexp_extract(url, '^[^?#]*'), '/([^/]*)$', 1) AS segment FROM delivery_files
)
SELECT
    delivery_id, format,
    CASE
        WHEN url IS NULL THEN new_name
        WHEN regexp_full_match(segment, '([^%]|%[0-9A-Fa-f]{2})*') THEN try(url_decode(replace(segment, '+', ' ')))
    END AS file_name,
    url IS NOT NULL AS reused,
    coalesce(file_name IN ('', '.', '..') OR regexp_matches(file_name, '[/\\]'), true) AS unsafe
FROM segments
