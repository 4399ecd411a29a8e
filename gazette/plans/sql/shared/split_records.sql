-- Every record with its unquoted fields, null for bad quoting.
SELECT
    delivery_id, record_no, record_text,
    if(record_no = 0 AND starts_with(record_text, chr(65279)), record_text[2:], record_text) AS line,
    CASE WHEN regexp_full_match(';' || line, '(;("([^"]|"")*"|[^";]*))+') THEN [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^";]*)', 1)
    ] END AS fields
FROM csv_records
