-- The data deliveries with a sound header, and their column names.
-- uses: check_csv_headers
SELECT d.*, h.fields AS names
FROM declarations d JOIN split_records h ON h.delivery_id = d.delivery_id AND h.record_no = 0
WHERE d.delivery_id NOT IN (SELECT delivery_id FROM check_csv_headers)
