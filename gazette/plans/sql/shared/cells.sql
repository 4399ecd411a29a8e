-- The fields of well-formed records, with what each would be as a value of every type.
-- uses: data_records, file_columns
SELECT
    c.*, r.record_no,
    nullif(r.fields[c.position], '') AS cell_text,
    trim(cell_text, ' ') AS bare,
    CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+') THEN try_cast(bare AS BIGINT) END AS as_integer,
    CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(bare AS DOUBLE)) THEN try_cast(bare AS DOUBLE) END AS as_number,
    CASE
        WHEN lower(bare) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower(bare) IN ('false', 'f', 'no', 'n', '0') THEN false
    END AS as_boolean,
    CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') AND bare >= '0001' THEN try_cast(bare AS DATE) END AS as_date,
    CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        AND bare >= '0001' THEN try_cast(bare AS TIMESTAMP) END AS as_datetime
FROM data_records r JOIN file_columns c USING (delivery_id)
WHERE NOT r.malformed
