-- uses: fitting_requests
WITH periods (accrual_periodicity, period) AS (VALUES
    ('daily', INTERVAL 1 DAY), ('weekly', INTERVAL 7 DAY), ('biweekly', INTERVAL 14 DAY), ('monthly', INTERVAL 1 MONTH),
    ('quarterly', INTERVAL 3 MONTH), ('biannually', INTERVAL 6 MONTH), ('annually', INTERVAL 12 MONTH)
), updates AS (
    SELECT topic, max(modified) AS last_update
    FROM (SELECT topic, modified FROM catalog_entries UNION ALL SELECT topic, day FROM fitting_requests)
    GROUP BY topic
)
SELECT
    topic, creator_ref, accrual_periodicity, last_update, (last_update + period)::DATE AS due_on,
    (DATE '2027-01-01' - due_on)::INT AS days_overdue
FROM datasheets JOIN periods USING (accrual_periodicity) JOIN updates ON topic = identifier
WHERE publication_status = 'published' AND days_overdue > 0
