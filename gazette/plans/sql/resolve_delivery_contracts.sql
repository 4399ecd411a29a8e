-- uses: declarations, column_types
WITH positions AS (
    SELECT *, unnest(if(len(attributes) = 0, [0], generate_series(1, len(attributes)))) AS position FROM declarations
)
SELECT
    delivery_id, position::INT AS position, model,
    CASE WHEN model IS NOT NULL THEN model IN (SELECT model FROM value_models) END AS model_known,
    attributes[position].name AS column_name,
    CASE WHEN position > 0 THEN coalesce(t.column_type, 'unsupported') END AS column_type,
    CASE WHEN position > 0 THEN attributes[position].mandatory IS TRUE END AS mandatory
FROM positions LEFT JOIN column_types t ON t.declared = upper(attributes[position].data_type)
