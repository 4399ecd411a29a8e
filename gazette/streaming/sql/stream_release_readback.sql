-- uses: file_pairs
SELECT
    release_id, count(*) AS staged_files, count(*) FILTER (done) AS equal_files,
    count(*) FILTER (NOT is_public) AS waiting_files, count(*) FILTER (is_public AND NOT done) AS failed_files,
    if(bool_and(done), max(public_at), NULL) AS verified_at
FROM file_pairs
WHERE is_staged
GROUP BY release_id
