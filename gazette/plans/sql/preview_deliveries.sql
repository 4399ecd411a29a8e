-- uses: check_delivery_requests, check_incoming_sheets, bad_contracts, resolve_file_names
-- uses: quarantine_bad_records, file_sizes
WITH verdicts AS (
    SELECT delivery_id, topic, has_data, CASE
        WHEN delivery_id IN (SELECT delivery_id FROM check_delivery_requests) THEN 'request'
        WHEN delivery_id IN (SELECT delivery_id FROM check_incoming_sheets) THEN 'sheet'
        WHEN delivery_id IN (SELECT delivery_id FROM bad_contracts) THEN 'contract'
        WHEN delivery_id IN (SELECT delivery_id FROM resolve_file_names WHERE unsafe) THEN 'file_name'
        WHEN delivery_id IN (SELECT delivery_id FROM check_csv_headers) THEN 'header'
        WHEN delivery_id IN (SELECT delivery_id FROM quarantine_bad_records) THEN 'records'
        ELSE 'accepted'
    END AS verdict
    FROM requests
)
SELECT
    delivery_id, topic, verdict,
    if(has_data AND verdict = 'accepted', object_count, NULL) AS object_count,
    if(has_data AND verdict = 'accepted', attribute_count, NULL) AS attribute_count
FROM verdicts LEFT JOIN file_sizes USING (delivery_id)
