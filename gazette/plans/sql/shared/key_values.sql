-- The value of each unique key in each record whose key cells are all filled.
-- uses: cells
WITH keys AS (
    SELECT model, unnest(unique_keys) AS names, generate_subscripts(unique_keys, 1) AS key_no FROM value_models
), parts AS (
    SELECT model, key_no, len(names) AS width, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM keys
)
SELECT
    delivery_id, key_no, record_no,
    list(coalesce(if(column_type = 'bigint', as_integer::VARCHAR, NULL), cell_text) ORDER BY place) AS key_value,
    string_agg(cell_text, '|' ORDER BY place) AS key_text
FROM cells JOIN parts USING (model, column_name)
GROUP BY delivery_id, key_no, record_no, width
HAVING count(cell_text) = width
