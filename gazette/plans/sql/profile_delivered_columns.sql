-- uses: type_delivered_values
WITH top AS (
    SELECT delivery_id, position, cell_text AS top_value, count(*) AS top_count
    FROM cells WHERE cell_text IS NOT NULL GROUP BY delivery_id, position, cell_text
    QUALIFY row_number() OVER (PARTITION BY delivery_id, position ORDER BY top_count DESC, top_value) = 1
)
SELECT
    delivery_id, position, c.column_name,
    count(record_no) AS cell_count,
    count(record_no) - count(cell_text) AS null_count,
    count(*) FILTER (failed) AS failed_count,
    count(DISTINCT cell_text) AS distinct_count,
    max(length(cell_text))::INT AS max_length,
    top_value, top_count
FROM file_columns c
LEFT JOIN cells USING (delivery_id, position)
LEFT JOIN type_delivered_values USING (delivery_id, position, record_no)
LEFT JOIN top USING (delivery_id, position)
GROUP BY ALL
