-- uses: public_entries
WITH facets AS (
    SELECT kind, topic, label, 'theme' AS facet, unnest(themes).code AS facet_value FROM public_entries
    UNION SELECT kind, topic, label, 'keyword', lower(trim(unnest(keywords), E' \t\r\n\f')) FROM public_entries
    UNION SELECT kind, topic, label, 'creator', creator.office_uri FROM public_entries
    UNION SELECT kind, topic, label, 'frequency', accrual_periodicity.code FROM public_entries
    UNION SELECT kind, topic, label, 'format', unnest(distributions).format FROM public_entries
)
SELECT
    facet, facet_value, count(*) AS entries, count(DISTINCT topic) AS topics,
    coalesce(sum(structure_summary.object_count), 0)::BIGINT AS object_count
FROM facets JOIN public_entries USING (kind, topic, label)
WHERE regexp_matches(facet_value, '\S')
GROUP BY ALL
