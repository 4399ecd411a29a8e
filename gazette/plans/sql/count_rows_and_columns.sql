-- uses: fed_resources, file_sizes
SELECT
    kind, topic, label, last_delivery_id AS delivery_id,
    if(last_delivery_id IS NULL, structure_summary.object_count, coalesce(s.object_count, 0)) AS object_count,
    if(last_delivery_id IS NULL, structure_summary.attribute_count, s.attribute_count) AS attribute_count
FROM catalog_entries FULL JOIN fed_resources USING (kind, topic, label)
LEFT JOIN file_sizes s ON s.delivery_id = last_delivery_id
WHERE kind IN ('D', 'I')
