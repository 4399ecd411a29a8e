-- The model and attributes that bind each data delivery.
-- uses: requests, sole_sheets
WITH in_force AS (
    SELECT
        r.*,
        CASE WHEN r.replaces OR d.identifier IS NULL
            THEN struct_pack(s.model, s.attributes, s.issues)
            ELSE struct_pack(d.model, d.attributes, d.issues)
        END AS sheet
    FROM requests r
    LEFT JOIN datasheets d ON d.identifier = r.topic
    LEFT JOIN sole_sheets s ON s.delivery_id = r.delivery_id
    WHERE r.has_data
), with_issue AS (
    SELECT *, [i FOR i IN sheet.issues IF is_series AND i.issue_label = label][1] AS issue FROM in_force
)
SELECT
    delivery_id, kind, topic, label, submitted_at,
    CASE
        WHEN regexp_matches(issue.model, '\S') THEN issue.model
        WHEN regexp_matches(sheet.model, '\S') THEN sheet.model
    END AS model,
    CASE WHEN len(issue.attributes) > 0 THEN issue.attributes ELSE coalesce(sheet.attributes, []) END AS attributes
FROM with_issue
