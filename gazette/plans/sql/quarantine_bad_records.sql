-- uses: type_delivered_values, check_mandatory_values, check_value_domains, key_values
WITH reasons AS (
    SELECT delivery_id, record_no, 1 AS rank, 'header' AS reason
    FROM csv_records SEMI JOIN check_csv_headers USING (delivery_id) WHERE record_no <> 0
    UNION ALL SELECT delivery_id, record_no, 2, 'malformed' FROM data_records WHERE malformed
    UNION ALL SELECT delivery_id, record_no, 3, 'type' FROM type_delivered_values WHERE failed
    UNION ALL SELECT delivery_id, record_no, 4, 'mandatory' FROM check_mandatory_values
    UNION ALL SELECT delivery_id, record_no, 5, 'domain' FROM check_value_domains
    UNION ALL SELECT delivery_id, record_no, 6, 'repeated_key' FROM key_values
    QUALIFY record_no > min(record_no) OVER (PARTITION BY delivery_id, key_no, key_value)
)
SELECT delivery_id, record_no, arg_min(reason, rank) AS reason, record_text
FROM reasons JOIN csv_records USING (delivery_id, record_no)
GROUP BY ALL
