-- One row per column of each file with a sound header.
-- uses: sound_files, resolve_delivery_contracts
SELECT
    f.delivery_id, f.topic, f.model, f.position::INT AS position, f.column_name,
    coalesce(c.column_type, 'string') AS column_type, c.mandatory IS TRUE AS mandatory
FROM (SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1) AS position FROM sound_files) f
LEFT JOIN resolve_delivery_contracts c ON c.delivery_id = f.delivery_id AND c.position = f.position
