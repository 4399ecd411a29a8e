-- uses: sheet_versions
SELECT
    identifier AS topic, version_no::INT AS version_no, delivery_id, submitted_at AS valid_from, valid_to,
    title, publication_status, coalesce(len(issues), 0)::INT AS issue_count
FROM sheet_versions
