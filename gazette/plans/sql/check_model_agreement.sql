-- uses: sheet_resources, column_types
WITH modelled AS (
    SELECT kind, topic, label, model, attributes, field_rules, unique_keys, m.model IS NOT NULL AS known
    FROM sheet_resources LEFT JOIN value_models m USING (model)
    WHERE regexp_matches(model, '\S')
),
names AS (
    SELECT *, unnest(list_distinct(list_concat(
        [a.name FOR a IN attributes], [r.name FOR r IN field_rules], flatten(unique_keys)
    ))) AS column_name
    FROM modelled
    WHERE known AND len(attributes) > 0
),
sides AS (
    SELECT
        *,
        [a FOR a IN attributes IF a.name = column_name][1] AS attribute,
        [r FOR r IN field_rules IF r.name = column_name][1] AS limits
    FROM names
),
judged AS (
    SELECT
        kind, topic, label, model, column_name,
        CASE
            WHEN attribute IS NULL AND list_contains(flatten(unique_keys), column_name) THEN 'key_without_column'
            WHEN attribute IS NULL THEN 'rule_without_column'
            WHEN limits IS NULL THEN 'column_without_rule'
            WHEN limits.value_kind = 'number' AND column_type IN ('date', 'timestamp_ntz') THEN 'type_conflict'
            WHEN limits.value_kind = 'date' AND column_type NOT IN ('date', 'string') THEN 'type_conflict'
            WHEN (attribute.mandatory IS TRUE) <> (limits.mandatory IS TRUE) THEN 'mandatory_differs'
        END AS rule
    FROM sides LEFT JOIN column_types ON declared = upper(attribute.data_type)
)
SELECT * FROM judged WHERE rule IS NOT NULL
UNION ALL
SELECT kind, topic, label, model, NULL, 'unknown_model' FROM modelled WHERE NOT known
