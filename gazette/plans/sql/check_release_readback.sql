-- uses: file_pairs
SELECT
    release_id, file_name,
    CASE
        WHEN NOT is_public THEN 'missing'
        WHEN NOT is_staged THEN 'unexpected'
        WHEN staged_bytes IS NULL OR public_bytes IS NULL THEN 'unreadable'
        WHEN NOT done THEN 'different'
        ELSE 'equal'
    END AS status,
    sha256(staged_bytes) AS staged_sha256, sha256(public_bytes) AS public_sha256
FROM file_pairs
