-- Deliveries with their target, their day and what they bring.
SELECT
    * EXCLUDE (label),
    coalesce(trim(label, E' \t\r\n\f'), '') AS given_label,
    if(is_series, 'I', 'D') AS kind,
    if(is_series, given_label, '') AS label,
    data_file IS NOT NULL AS has_data,
    metadata_file IS NOT NULL OR publication_mode = 'repository-metadata' AS replaces,
    timezone('Europe/Zurich', submitted_at)::DATE AS day
FROM deliveries
