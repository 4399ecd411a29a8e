WITH RECURSIVE reports AS (
    SELECT DISTINCT release_id, try_cast(try(decode(file_bytes)) AS JSON) AS content
    FROM release_files WHERE area = 'log' AND file_name = 'report.json'
), releases AS (
    SELECT DISTINCT release_id,
        if(json_type(content, 'sourceReleaseId') = 'VARCHAR', content ->> 'sourceReleaseId', NULL) AS source_id
    FROM release_files LEFT JOIN reports USING (release_id)
), descendants AS (
    SELECT release_id, release_id AS root_id, 0::BIGINT AS depth, source_id IS NOT NULL AS broken
    FROM releases WHERE source_id IS NULL OR source_id NOT IN (SELECT release_id FROM releases)
    UNION ALL
    SELECT r.release_id, d.root_id, d.depth + 1, d.broken FROM descendants d JOIN releases r ON r.source_id = d.release_id
)
SELECT release_id, source_id, root_id, depth, coalesce(broken, true) AS broken
FROM releases LEFT JOIN descendants USING (release_id)
