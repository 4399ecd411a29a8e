-- uses: sheet_versions
WITH winners AS (SELECT * FROM sheet_versions WHERE valid_to IS NULL),
new_issues AS (SELECT identifier, unnest(issues) AS own, generate_subscripts(issues, 1) AS position FROM winners),
old_issues AS (SELECT identifier, unnest(issues) AS accepted FROM datasheets)
SELECT
    w.identifier AS topic, 0 AS position, '' AS label,
    if(d.identifier IS NULL, w.issued, coalesce(e.issued, d.issued)) AS issued,
    if(d.identifier IS NULL, w.modified, coalesce(e.modified, d.modified, w.modified)) AS modified
FROM winners w
LEFT JOIN datasheets d ON d.identifier = w.identifier
LEFT JOIN catalog_entries e ON e.topic = w.identifier AND e.kind = if(w.is_series, 'S', 'D') AND e.label = ''
UNION ALL
SELECT
    n.identifier, n.position::INT, own.issue_label,
    CASE WHEN e.topic NOTNULL THEN e.issued WHEN o.identifier NOTNULL THEN accepted.issued ELSE own.issued END,
    CASE WHEN e.topic NOTNULL THEN e.modified ELSE coalesce(accepted.modified, own.modified) END
FROM new_issues n
LEFT JOIN old_issues o ON o.identifier = n.identifier AND accepted.issue_label = own.issue_label
LEFT JOIN catalog_entries e ON e.topic = n.identifier AND e.kind = 'I' AND e.label = own.issue_label
