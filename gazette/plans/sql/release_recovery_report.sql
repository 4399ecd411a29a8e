-- uses: file_pairs
SELECT
    release_id,
    CASE
        WHEN bool_and(done) THEN 'complete'
        WHEN bool_or(done AND file_name = 'current.json') THEN 'accepted'
        WHEN bool_or(is_public AND public_bytes IS NULL AND file_name = 'current.json') THEN 'unknown'
        ELSE 'not_published'
    END AS state,
    count(*) FILTER (NOT done) AS pending_files,
    coalesce(sum(octet_length(staged_bytes)) FILTER (NOT done), 0)::BIGINT AS pending_bytes,
    first(file_name ORDER BY file_name = 'opendata.rdf', file_name = 'current.json', file_name) FILTER (NOT done)
        AS next_file
FROM file_pairs
WHERE is_staged
GROUP BY release_id
