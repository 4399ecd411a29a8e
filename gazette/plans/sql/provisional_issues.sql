-- uses: current_resources
SELECT
    topic, label, c.identifier, c.title, c.description, c.publication_status, c.is_current_issue, c.issued,
    c.modified, c.model,
    coalesce(array_to_string([coalesce(a.name, '') FOR a IN c.attributes], '|'), '') AS attribute_names,
    f.deliveries, e.identifier IS NOT NULL AS in_catalog
FROM current_resources c
JOIN fed_resources f USING (kind, topic, label)
LEFT JOIN catalog_entries e USING (kind, topic, label)
WHERE provisional
