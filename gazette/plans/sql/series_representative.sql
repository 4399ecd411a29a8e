SELECT
    s.topic, count(i.topic) OVER (PARTITION BY s.topic) AS issue_count, i.label, i.identifier,
    i.structure_summary.object_count, i.structure_summary.attribute_count
FROM catalog_entries s LEFT JOIN catalog_entries i ON i.topic = s.topic AND i.kind = 'I'
WHERE s.kind = 'S'
QUALIFY row_number() OVER (
    PARTITION BY s.topic
    ORDER BY (i.is_current_issue AND i.publication_status = 'published') IS TRUE DESC, i.modified DESC NULLS LAST,
        i.identifier, i.label
) = 1
