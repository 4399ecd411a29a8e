-- uses: requests
SELECT
    day,
    CASE WHEN has_data AND replaces THEN 'both' WHEN has_data THEN 'data' WHEN replaces THEN 'metadata' ELSE 'none' END
        AS content,
    count(*) AS deliveries, count(DISTINCT topic) AS topics, min(submitted_at) AS first_at, max(submitted_at) AS last_at
FROM requests
GROUP BY ALL
