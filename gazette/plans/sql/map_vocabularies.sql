-- uses: sheet_resources
WITH codes AS (
    SELECT kind, topic, label, 'theme' AS vocabulary, generate_subscripts(themes, 1) AS position, unnest(themes) AS code
    FROM sheet_resources
    UNION ALL SELECT kind, topic, label, 'access', 1, access_level FROM sheet_resources
    UNION ALL SELECT kind, topic, label, 'frequency', 1, accrual_periodicity FROM sheet_resources
)
SELECT codes.* REPLACE (position::INT AS position), setting_value AS uri
FROM codes JOIN portal_settings ON setting_key = vocabulary || '.' || code
