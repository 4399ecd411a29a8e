-- uses: preview_deliveries
SELECT
    coalesce(creator_ref, '') AS office, date_trunc('month', day)::DATE AS month,
    count(*) AS deliveries, count(DISTINCT r.topic) AS topics,
    count(*) FILTER (verdict = 'accepted') AS accepted,
    count(*) FILTER (verdict = 'request') AS rejected_request,
    count(*) FILTER (verdict IN ('sheet', 'contract', 'file_name')) AS rejected_metadata,
    count(*) FILTER (verdict IN ('header', 'records')) AS rejected_data,
    coalesce(sum(object_count), 0)::BIGINT AS accepted_records
FROM requests r JOIN preview_deliveries USING (delivery_id) LEFT JOIN datasheets ON identifier = r.topic
GROUP BY ALL
