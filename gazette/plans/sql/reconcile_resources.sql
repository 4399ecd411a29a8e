-- uses: current_resources
SELECT
    kind, topic, label, f.deliveries IS NOT NULL AS delivered,
    coalesce(c.identifier, e.identifier) AS identifier,
    coalesce(c.title, e.title) AS title,
    coalesce(c.description, e.description) AS description,
    coalesce(c.publication_status, 'in_review') AS publication_status,
    c.is_current_issue IS TRUE AS is_current_issue,
    coalesce(e.issued, c.issued, first_day) AS issued,
    coalesce(last_day, e.modified, c.modified) AS modified,
    if(c.topic IS NULL, e.model, c.model) AS model,
    if(c.topic IS NULL, e.survey_method, c.survey_method) AS survey_method,
    if(c.topic IS NULL, e.data_available_from, c.data_available_from) AS data_available_from,
    if(c.topic IS NULL, e.further_uses, c.further_uses) AS further_uses,
    if(c.topic IS NULL, e.auxiliary_data, c.auxiliary_data) AS auxiliary_data
FROM catalog_entries e
FULL JOIN fed_resources f USING (kind, topic, label)
LEFT JOIN current_resources c USING (kind, topic, label)
