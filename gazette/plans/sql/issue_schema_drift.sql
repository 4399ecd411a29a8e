-- uses: sheet_resources, column_types
WITH steps AS (
    SELECT topic, label, lag(label) OVER (PARTITION BY topic ORDER BY issue_no) AS previous_label
    FROM sheet_resources WHERE kind = 'I' QUALIFY issue_no > 1
), columns AS (
    SELECT topic, label, a.name AS column_name, arg_min(coalesce(column_type, 'unsupported'), place) AS column_type
    FROM (SELECT *, unnest(attributes) AS a, generate_subscripts(attributes, 1) AS place FROM sheet_resources)
    LEFT JOIN column_types ON declared = upper(a.data_type)
    WHERE kind = 'I' AND a.name IS NOT NULL
    GROUP BY ALL
), earlier AS (
    SELECT s.*, column_name, column_type AS old_type
    FROM steps s JOIN columns c ON c.topic = s.topic AND c.label = s.previous_label
), later AS (
    SELECT s.*, column_name, column_type AS new_type FROM steps s JOIN columns USING (topic, label)
)
SELECT
    topic, label, column_name, previous_label,
    CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change,
    old_type, new_type
FROM earlier FULL JOIN later USING (topic, label, previous_label, column_name)
WHERE old_type IS DISTINCT FROM new_type
