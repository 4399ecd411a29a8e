-- uses: sheet_resources
SELECT
    kind, topic, label, identifier, title, description, publication_status, is_current_issue, issued, modified,
    creator_ref, access_level, accrual_periodicity, model, survey_method, data_available_from, further_uses,
    auxiliary_data
FROM sheet_resources
