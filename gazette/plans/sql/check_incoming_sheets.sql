WITH sheets AS (
    SELECT
        *,
        coalesce(creator_ref IN (SELECT identifier FROM offices), false) AS creator_known,
        list_prepend(publication_status, [i.publication_status FOR i IN issues]) AS statuses,
        [i.issue_label FOR i IN issues IF i.issue_label IS NOT NULL] AS labels,
        flatten(list_prepend(temporal_coverage, [i.temporal_coverage FOR i IN issues])) AS periods,
        flatten([[i.identifier, i.issue_label] FOR i IN issues]) AS issue_keys
    FROM incoming_sheets
)
SELECT delivery_id, rule, count(*)::INT AS sheets
FROM sheets, unnest([
    if(regexp_matches(identifier, '\S'), NULL, 'identifier'),
    if(regexp_matches(title, '\S'), NULL, 'title'),
    if(regexp_matches(description, '\S'), NULL, 'description'),
    ['status' FOR s IN statuses IF coalesce(s, '') NOT IN ('draft', 'in_review', 'published', 'archived')][1],
    if(creator_known, NULL, 'creator'),
    ['issue_key' FOR k IN issue_keys IF regexp_matches(k, '\S') IS NOT TRUE][1],
    if(len(labels) > list_unique(labels), 'repeated_label', NULL),
    ['coverage' FOR p IN periods IF p.start_date > p.end_date][1]
]) AS broken (rule)
WHERE rule IS NOT NULL
GROUP BY ALL
