-- Roots and issues, the latter completed from their series.
SELECT if(is_series, 'S', 'D') AS kind, identifier AS topic, '' AS label, false AS is_current_issue, * EXCLUDE (issues)
FROM datasheets
UNION ALL BY NAME
SELECT
    'I' AS kind, s.identifier AS topic, i.issue_label AS label, i.identifier, i.issued,
    i.is_current_issue IS TRUE AS is_current_issue,
    if(s.publication_status = 'published', i.publication_status, s.publication_status) AS publication_status,
    if(regexp_matches(i.title, '\S'), i.title, s.title || ' ' || i.issue_label) AS title,
    if(regexp_matches(i.description, '\S'), i.description, s.description) AS description,
    if(regexp_matches(i.model, '\S'), i.model, s.model) AS model,
    if(regexp_matches(i.survey_method, '\S'), i.survey_method, s.survey_method) AS survey_method,
    if(regexp_matches(i.data_available_from, '\S'), i.data_available_from, s.data_available_from)
        AS data_available_from,
    if(regexp_matches(i.further_uses, '\S'), i.further_uses, s.further_uses) AS further_uses,
    if(regexp_matches(i.auxiliary_data, '\S'), i.auxiliary_data, s.auxiliary_data) AS auxiliary_data,
    coalesce(i.accrual_periodicity, s.accrual_periodicity) AS accrual_periodicity,
    coalesce(i.modified, s.modified) AS modified,
    if(len(i.attributes) > 0, 'issue', 'series') AS attribute_source,
    if(len(i.attributes) > 0, i.attributes, s.attributes) AS attributes,
    if(len(i.temporal_coverage) > 0, 'issue', 'series') AS coverage_source,
    if(len(i.temporal_coverage) > 0, i.temporal_coverage, s.temporal_coverage) AS temporal_coverage,
    s.creator_ref, s.access_level, s.contact_point, s.themes, s.keywords, s.issue_no
FROM (SELECT *, unnest(issues) AS i, generate_subscripts(issues, 1) AS issue_no FROM datasheets) s
