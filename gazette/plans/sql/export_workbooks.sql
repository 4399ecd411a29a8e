-- uses: type_delivered_values, file_sizes
WITH latest AS (
    SELECT * FROM sound_files
    WHERE delivery_id NOT IN (SELECT delivery_id FROM data_records WHERE malformed)
        AND delivery_id NOT IN (SELECT delivery_id FROM type_delivered_values WHERE failed)
    QUALIFY row_number() OVER (PARTITION BY kind, topic, label ORDER BY submitted_at DESC, delivery_id DESC) = 1
)
SELECT
    l.kind, l.topic, l.label, delivery_id,
    if(object_count + 1 > 1048576, 'too_large', 'written') AS status,
    object_count + 1 AS sheet_rows,
    attribute_count AS sheet_columns,
    count(cell_text) FILTER (column_type = 'string') AS text_cells,
    count(cell_text) FILTER (column_type IN ('bigint', 'double')) AS number_cells,
    count(cell_text) FILTER (column_type = 'boolean') AS boolean_cells,
    count(cell_text) FILTER (column_type IN ('date', 'timestamp_ntz')) AS date_cells
FROM latest l JOIN file_sizes USING (delivery_id) LEFT JOIN cells USING (delivery_id)
GROUP BY ALL
