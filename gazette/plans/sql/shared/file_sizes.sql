-- The number of data records and of header names of each delivery that has records.
-- uses: split_records
SELECT
    delivery_id,
    count(*) FILTER (record_no <> 0) AS object_count,
    (max(len(fields)) FILTER (record_no = 0))::INT AS attribute_count
FROM split_records
GROUP BY delivery_id
