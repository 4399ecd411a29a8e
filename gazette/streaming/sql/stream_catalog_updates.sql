-- uses: reconcile_resources
SELECT
    kind, topic, label, identifier, publication_status, issued, modified,
    coalesce(deliveries, 0) AS deliveries, last_delivery_id
FROM reconcile_resources LEFT JOIN fed_resources USING (kind, topic, label)
