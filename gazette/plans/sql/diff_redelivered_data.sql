-- uses: requests, file_sizes
WITH pairs AS (
    SELECT
        delivery_id,
        lag(delivery_id) OVER (PARTITION BY kind, topic, label ORDER BY submitted_at, delivery_id) AS previous_id
    FROM requests WHERE has_data QUALIFY previous_id IS NOT NULL
), contents AS (
    SELECT delivery_id, record_no = 0 AS is_header, coalesce(to_json(fields)::VARCHAR, 'raw ' || line) AS content,
        count(*) AS times
    FROM split_records GROUP BY ALL
), common AS (
    SELECT p.delivery_id, sum(least(n.times, o.times)) AS records
    FROM pairs p
    JOIN contents n ON n.delivery_id = p.delivery_id AND NOT n.is_header
    JOIN contents o ON o.delivery_id = p.previous_id AND NOT o.is_header AND o.content = n.content
    GROUP BY ALL
)
SELECT
    p.delivery_id, p.previous_id,
    coalesce(c.records, 0)::BIGINT AS kept,
    coalesce(n.object_count, 0) - kept AS added,
    coalesce(o.object_count, 0) - kept AS removed,
    nh.content IS DISTINCT FROM oh.content AS header_changed
FROM pairs p
LEFT JOIN common c ON c.delivery_id = p.delivery_id
LEFT JOIN file_sizes n ON n.delivery_id = p.delivery_id
LEFT JOIN file_sizes o ON o.delivery_id = p.previous_id
LEFT JOIN contents nh ON nh.delivery_id = p.delivery_id AND nh.is_header
LEFT JOIN contents oh ON oh.delivery_id = p.previous_id AND oh.is_header
