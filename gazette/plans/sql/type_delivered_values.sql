-- uses: cells
SELECT
    delivery_id, record_no, position,
    CASE column_type WHEN 'string' THEN cell_text END AS text_value,
    CASE column_type WHEN 'bigint' THEN as_integer END AS long_value,
    CASE column_type WHEN 'double' THEN as_number END AS double_value,
    CASE column_type WHEN 'boolean' THEN as_boolean END AS boolean_value,
    CASE column_type WHEN 'date' THEN as_date END AS date_value,
    CASE column_type WHEN 'timestamp_ntz' THEN as_datetime END AS datetime_value,
    cell_text IS NOT NULL AND text_value IS NULL AND long_value IS NULL AND double_value IS NULL
        AND boolean_value IS NULL AND date_value IS NULL AND datetime_value IS NULL AS failed
FROM cells
