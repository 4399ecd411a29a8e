-- Each topic's first sheet and every later offer that replaces metadata, numbered.
-- uses: offers
WITH versions AS (
    SELECT * FROM (SELECT *, true AS has_datasheet FROM datasheets UNION ALL BY NAME SELECT * FROM offers)
    QUALIFY replaces OR row_number() OVER (PARTITION BY identifier ORDER BY submitted_at NULLS FIRST, delivery_id) = 1
)
SELECT *, row_number() OVER history AS version_no, lead(submitted_at) OVER history AS valid_to
FROM versions
WINDOW history AS (PARTITION BY identifier ORDER BY submitted_at NULLS FIRST, delivery_id)
