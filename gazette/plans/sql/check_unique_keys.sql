-- uses: key_values
SELECT
    delivery_id, key_no::INT AS key_no, min(record_no) AS first_record_no, max(record_no) AS last_record_no,
    count(*) AS occurrences, arg_min(key_text, record_no) AS key_text
FROM key_values
GROUP BY delivery_id, key_no, key_value
HAVING count(*) > 1
