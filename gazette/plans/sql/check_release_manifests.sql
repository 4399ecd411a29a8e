WITH staged AS (SELECT DISTINCT * FROM release_files WHERE area = 'staged'),
names AS (SELECT release_id, list(file_name) AS staged_names FROM staged GROUP BY release_id),
manifests AS (
    SELECT release_id, try_cast(try(decode(file_bytes)) AS JSON) AS content FROM staged WHERE file_name = 'current.json'
), fields AS (
    SELECT
        release_id, content, content ->> 'releaseId' AS id, content ->> 'datasheets' AS sheets_file,
        content ->> 'catalog' AS catalog_file, content ->> 'views' AS views_file
    FROM manifests
)
SELECT
    release_id,
    CASE
        WHEN json_type(content) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN try_cast((content -> 'schemaVersion')::VARCHAR AS DOUBLE) IS DISTINCT FROM 1 THEN 'version'
        WHEN (json_type(content, 'releaseId') = 'VARCHAR'
            AND regexp_full_match(id, '[A-Za-z0-9][A-Za-z0-9_-]{0,127}')) IS NOT TRUE THEN 'release_id'
        WHEN sheets_file IS DISTINCT FROM 'datasheets-' || id || '.xtf' THEN 'datasheets'
        WHEN NOT json_exists(content, 'catalog') OR catalog_file <> 'published-catalog-' || id || '.xtf' THEN 'catalog'
        WHEN json_exists(content, 'views') AND views_file IS DISTINCT FROM 'catalog-' || id || '.db' THEN 'views'
        WHEN NOT list_has_all(staged_names, [sheets_file, catalog_file, views_file]) THEN 'file_missing'
        ELSE 'ok'
    END AS verdict,
    if(verdict = 'ok', catalog_file IS NOT NULL, NULL) AS has_catalog
FROM fields JOIN names USING (release_id)
