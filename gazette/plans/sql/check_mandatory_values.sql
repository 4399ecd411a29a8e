-- uses: cells
SELECT delivery_id, record_no, column_name, if(cell_text IS NULL, 'empty', 'spaces') AS problem
FROM cells
WHERE mandatory AND regexp_full_match(coalesce(cell_text, ''), '\p{Zs}*')
