-- uses: converted_files, sheet_resources
WITH latest AS (
    SELECT f.* FROM converted_files f JOIN sheet_resources r USING (kind, topic, label)
    WHERE kind = 'I' AND r.publication_status = 'published'
    QUALIFY row_number() OVER (PARTITION BY topic, label ORDER BY submitted_at DESC, delivery_id DESC) = 1
), totals AS (
    SELECT l.topic, l.label, c.column_name, delivery_id, count(as_integer) AS value_count,
        sum(as_integer)::DECIMAL(38, 0) AS total
    FROM latest l JOIN file_columns c USING (delivery_id) LEFT JOIN cells USING (delivery_id, position)
    WHERE c.column_type = 'bigint'
    GROUP BY ALL
)
SELECT *, lag(label) OVER issues AS previous_label, total - lag(total) OVER issues AS change
FROM totals
WINDOW issues AS (PARTITION BY topic, column_name ORDER BY label)
