-- uses: sheet_resources
WITH chosen AS (
    SELECT kind, topic, label, false AS withdrawn, contact_point, keywords, themes, attributes, temporal_coverage,
        access_level AS access_code, accrual_periodicity AS frequency_code
    FROM sheet_resources SEMI JOIN catalog_entries USING (kind, topic, label)
    UNION ALL
    SELECT kind, topic, label, true, contact_point, keywords, [t.code FOR t IN themes], attributes, temporal_coverage,
        access_rights.code, accrual_periodicity.code
    FROM catalog_entries ANTI JOIN sheet_resources USING (kind, topic, label)
)
SELECT
    kind, topic, label, withdrawn, contact_point.email AS contact_email,
    coalesce(array_to_string([coalesce(k, '') FOR k IN keywords], '|'), '') AS keywords,
    coalesce(array_to_string([coalesce(t, '') FOR t IN themes], '|'), '') AS theme_codes,
    coalesce(array_to_string([coalesce(a.name, '') FOR a IN attributes], '|'), '') AS attribute_names,
    coalesce(len(temporal_coverage), 0)::INT AS period_count,
    access_code, frequency_code
FROM chosen
