-- uses: split_records
SELECT
    r.delivery_id, r.record_no,
    CASE
        WHEN r.fields IS NULL THEN 'bad_quotes'
        WHEN h.fields IS NULL THEN 'no_header'
        WHEN len(r.fields) <> len(h.fields) THEN 'ragged'
        ELSE 'ok'
    END AS status,
    len(r.fields)::INT AS field_count,
    list_aggregate(r.fields, 'string_agg', '|') AS field_values
FROM split_records r LEFT JOIN split_records h ON h.delivery_id = r.delivery_id AND h.record_no = 0
