-- uses: sheet_versions
WITH sheets AS (
    SELECT 'old' AS side, * FROM datasheets
    UNION ALL BY NAME SELECT 'new' AS side, * FROM sheet_versions WHERE valid_to IS NULL
), issue_rows AS (
    SELECT side, identifier AS topic, unnest(issues) AS issue, generate_subscripts(issues, 1) AS place FROM sheets
), resources AS (
    SELECT if(is_series, 'S', 'D') AS kind, identifier AS topic, '' AS label, * FROM sheets
    UNION ALL BY NAME
    SELECT side, 'I' AS kind, topic, issue.issue_label AS label, issue.* FROM issue_rows
    WHERE issue.issue_label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY side, topic, issue.issue_label ORDER BY place) = 1
), compared AS (
    SELECT kind, topic, label, o.side AS was, n.side AS remains, concat_ws('|',
        if(o.identifier IS DISTINCT FROM n.identifier, 'identifier', NULL),
        if(o.title IS DISTINCT FROM n.title, 'title', NULL),
        if(o.description IS DISTINCT FROM n.description, 'description', NULL),
        if(o.publication_status IS DISTINCT FROM n.publication_status, 'publication_status', NULL),
        if(o.issued IS DISTINCT FROM n.issued, 'issued', NULL),
        if(o.modified IS DISTINCT FROM n.modified, 'modified', NULL),
        if(o.model IS DISTINCT FROM n.model, 'model', NULL),
        if(o.survey_method IS DISTINCT FROM n.survey_method, 'survey_method', NULL),
        if(o.data_available_from IS DISTINCT FROM n.data_available_from, 'data_available_from', NULL),
        if(o.further_uses IS DISTINCT FROM n.further_uses, 'further_uses', NULL),
        if(o.auxiliary_data IS DISTINCT FROM n.auxiliary_data, 'auxiliary_data', NULL),
        if(coalesce(o.attributes, []) IS DISTINCT FROM coalesce(n.attributes, []), 'attributes', NULL),
        if(coalesce(o.temporal_coverage, []) IS DISTINCT FROM coalesce(n.temporal_coverage, []),
            'temporal_coverage', NULL),
        if(o.accrual_periodicity IS DISTINCT FROM n.accrual_periodicity, 'accrual_periodicity', NULL),
        if(o.is_current_issue IS DISTINCT FROM n.is_current_issue, 'is_current_issue', NULL),
        if(o.creator_ref IS DISTINCT FROM n.creator_ref, 'creator_ref', NULL),
        if(o.access_level IS DISTINCT FROM n.access_level, 'access_level', NULL),
        if(json_merge_patch('{}', coalesce(to_json(o.contact_point), '{}'))
            <> json_merge_patch('{}', coalesce(to_json(n.contact_point), '{}')), 'contact_point', NULL),
        if(coalesce(o.themes, []) IS DISTINCT FROM coalesce(n.themes, []), 'themes', NULL),
        if(coalesce(o.keywords, []) IS DISTINCT FROM coalesce(n.keywords, []), 'keywords', NULL)
    ) AS fields
    FROM (FROM resources WHERE side = 'old') o FULL JOIN (FROM resources WHERE side = 'new') n USING (kind, topic, label)
)
SELECT
    kind, topic, label,
    CASE WHEN was IS NULL THEN 'added' WHEN remains IS NULL THEN 'removed' ELSE 'changed' END AS change,
    if(change = 'changed', fields, NULL) AS changed_fields
FROM compared
WHERE change <> 'changed' OR fields <> ''
