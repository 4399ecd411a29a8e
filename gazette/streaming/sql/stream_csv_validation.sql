-- uses: type_delivered_values, check_mandatory_values, file_sizes
WITH faults AS (
    SELECT delivery_id, record_no, 'malformed' AS fault FROM data_records WHERE malformed
    UNION ALL SELECT delivery_id, record_no, 'failed' FROM type_delivered_values WHERE failed
    UNION ALL SELECT delivery_id, record_no, 'missing' FROM check_mandatory_values
), counts AS (
    SELECT
        delivery_id, count(*) FILTER (fault = 'malformed') AS malformed_records,
        count(*) FILTER (fault = 'failed') AS failed_cells, count(*) FILTER (fault = 'missing') AS missing_cells,
        min(record_no) AS first_bad_record
    FROM sound_files LEFT JOIN faults USING (delivery_id)
    GROUP BY delivery_id
)
SELECT
    delivery_id, object_count AS data_records, failed_cells IS NOT NULL AS header_sound,
    malformed_records, failed_cells, missing_cells, first_bad_record
FROM declarations JOIN file_sizes USING (delivery_id) LEFT JOIN counts USING (delivery_id)
