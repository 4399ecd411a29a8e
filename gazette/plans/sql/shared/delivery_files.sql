-- For each data delivery and format the published URL, if any, and the name that it would get anew.
-- uses: requests
SELECT
    delivery_id, kind, topic, label, format,
    [d FOR d IN distributions IF d.format = format][1].download_url AS url,
    topic || if(is_series, '_' || replace(replace(url_encode(label), '%2A', '*'), '~', '%7E'), '') AS stem,
    if(strlen(stem) > 220, topic[:120] || '_' || sha256(label), stem) || '.' || format AS new_name
FROM requests LEFT JOIN catalog_entries USING (kind, topic, label), unnest(['csv', 'xlsx', 'parquet']) AS f (format)
WHERE has_data
