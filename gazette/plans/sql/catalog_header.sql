-- uses: public_entries, settings
SELECT
    setting['baseUri'] || '/catalog' AS catalog_uri,
    setting['title'] AS title,
    (SELECT name FROM offices WHERE identifier = setting['publisher']) AS publisher_name,
    (SELECT coalesce(string_agg(identifier, '|' ORDER BY identifier), '') FROM offices) AS agents,
    (SELECT coalesce(max(modified), DATE '2027-01-01') FROM catalog_entries) AS modified,
    EXISTS (FROM catalog_entries) AS catalog_present,
    (SELECT count(*) FROM catalog_entries) AS resource_count,
    (SELECT count(*) FROM public_entries) AS dataset_count,
    (SELECT count(*) FROM public_entries, unnest(distributions) AS f (d) WHERE lower(d.format) = 'parquet')
        AS view_count
FROM settings
