-- uses: check_delivery_requests, check_incoming_sheets
WITH candidates AS (
    SELECT * FROM datasheets
    UNION ALL BY NAME
    SELECT s.*, r.submitted_at, r.replaces
    FROM requests r
    JOIN incoming_sheets s USING (delivery_id)
    ANTI JOIN check_delivery_requests USING (delivery_id)
    ANTI JOIN check_incoming_sheets USING (delivery_id)
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY identifier ORDER BY submitted_at NULLS FIRST, delivery_id) AS place
    FROM candidates
)
SELECT
    identifier AS topic, delivery_id, title, publication_status,
    coalesce(array_to_string([coalesce(i.issue_label, '') FOR i IN issues], '|'), '') AS issue_labels,
    count(delivery_id) OVER (PARTITION BY identifier) AS offers
FROM ordered
QUALIFY place = max(if(replaces, place, 1)) OVER (PARTITION BY identifier)
