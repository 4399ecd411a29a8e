-- uses: sheet_versions
SELECT
    identifier AS topic,
    CASE WHEN delivery_id IS NULL THEN 'kept' WHEN has_datasheet THEN 'replaced' ELSE 'added' END AS action,
    delivery_id, is_series, title, publication_status, survey_method,
    coalesce(array_to_string([coalesce(k, '') FOR k IN keywords], '|'), '') AS keywords,
    coalesce(array_to_string([coalesce(a.name, '') FOR a IN attributes], '|'), '') AS attribute_names,
    coalesce(array_to_string([coalesce(i.issue_label, '') FOR i IN issues], '|'), '') AS issue_labels
FROM sheet_versions
WHERE valid_to IS NULL
