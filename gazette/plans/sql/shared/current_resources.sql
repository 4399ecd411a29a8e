-- The documented resources, and a provisional one for each fed issue that is not documented.
-- uses: sheet_resources, fed_resources
SELECT *, false AS provisional FROM sheet_resources
UNION ALL BY NAME
SELECT
    f.kind, f.topic, f.label, true AS provisional, false AS is_current_issue,
    d.* EXCLUDE (issues) REPLACE (
        f.topic || '_issue_' || sha256(f.label)[:24] AS identifier, d.title || ' ' || f.label AS title,
        'in_review' AS publication_status, NULL AS issued
    )
FROM fed_resources f ANTI JOIN sheet_resources USING (kind, topic, label) JOIN datasheets d ON d.identifier = f.topic
