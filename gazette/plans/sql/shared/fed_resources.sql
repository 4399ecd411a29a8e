-- The resources that fitting deliveries feed; data for an issue feeds its series too.
-- uses: fitting_requests
SELECT
    kind, topic, label, count(*) AS deliveries, min(day) AS first_day, max(day) AS last_day,
    last(delivery_id ORDER BY submitted_at, delivery_id) AS last_delivery_id
FROM (
    SELECT * FROM fitting_requests
    UNION ALL SELECT * REPLACE ('S' AS kind, '' AS label) FROM fitting_requests WHERE is_series
)
GROUP BY ALL
