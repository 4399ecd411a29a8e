-- uses: converted_files
SELECT
    c.delivery_id, c.position, c.column_name, c.column_type,
    count(v.record_no) AS row_count,
    count(v.record_no) - count(v.cell_text) AS null_count,
    min(v.as_number) FILTER (c.column_type IN ('bigint', 'double')) AS min_number,
    max(v.as_number) FILTER (c.column_type IN ('bigint', 'double')) AS max_number,
    CASE c.column_type WHEN 'string' THEN coalesce(sum(length(v.cell_text)), 0)::BIGINT END AS text_length
FROM file_columns c
SEMI JOIN converted_files USING (delivery_id)
LEFT JOIN cells v USING (delivery_id, position)
GROUP BY c.delivery_id, c.position, c.column_name, c.column_type
