-- The staged and the public side of each release file.
WITH files AS (SELECT DISTINCT * FROM release_files)
SELECT
    release_id, file_name, s.area NOTNULL AS is_staged, p.area NOTNULL AS is_public, p.stored_at AS public_at,
    s.file_bytes AS staged_bytes, p.file_bytes AS public_bytes, (s.file_bytes = p.file_bytes) IS TRUE AS done
FROM (FROM files WHERE area = 'staged') s FULL JOIN (FROM files WHERE area = 'public') p USING (release_id, file_name)
