-- uses: declarations, split_records
WITH headers AS (
    SELECT d.delivery_id, d.attributes, h.record_no, h.fields
    FROM declarations d LEFT JOIN split_records h ON h.delivery_id = d.delivery_id AND h.record_no = 0
), names AS (
    SELECT delivery_id, position, fields[position] AS name, attributes[position].name AS declared, attributes
    FROM headers, unnest(generate_series(1, greatest(len(fields), len(attributes)))) AS places (position)
    WHERE fields IS NOT NULL
), faults AS (
    SELECT delivery_id, if(record_no IS NULL, 'no_header', 'bad_quotes') AS rule, NULL AS position
    FROM headers WHERE fields IS NULL
    UNION ALL
    SELECT delivery_id, 'blank_name', position FROM names WHERE NOT regexp_matches(name, '\S')
    UNION ALL
    SELECT delivery_id, 'repeated_name', position FROM names WHERE regexp_matches(name, '\S')
    QUALIFY row_number() OVER (PARTITION BY delivery_id, lower(name) ORDER BY position) > 1
    UNION ALL
    SELECT delivery_id, 'mismatch', position FROM names WHERE len(attributes) > 0 AND (name = declared) IS NOT TRUE
)
SELECT delivery_id, rule, min(position)::INT AS position FROM faults GROUP BY ALL
