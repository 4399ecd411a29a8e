-- uses: requests, sole_sheets
SELECT r.delivery_id, rule, r.topic
FROM requests r
LEFT JOIN sole_sheets s ON s.delivery_id = r.delivery_id
LEFT JOIN datasheets d ON d.identifier = r.topic,
unnest([
    if(publication_mode NOT IN ('delivery', 'repository-metadata'), 'unknown_mode', NULL),
    if(publication_mode = 'repository-metadata' AND (has_data OR metadata_file NOTNULL), 'uploads_not_allowed', NULL),
    if(publication_mode = 'delivery' AND NOT has_data AND metadata_file IS NULL, 'nothing_uploaded', NULL),
    if(s.delivery_id IS NULL, 'sheet_count', NULL),
    if(s.delivery_id NOTNULL AND (s.identifier IS DISTINCT FROM topic OR s.is_series <> r.is_series),
        'sheet_mismatch', NULL),
    if(d.is_series <> r.is_series, 'kind_changed', NULL),
    if(r.is_series AND has_data AND given_label = '', 'label_missing', NULL),
    if(has_data AND length(given_label) > 100, 'label_too_long', NULL)
]) AS broken (rule)
WHERE rule IS NOT NULL
