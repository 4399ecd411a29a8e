-- uses: archived_results
WITH per_sender AS (
    SELECT abstimmungstag, bund_id, geschaeftstyp, sender_id, coalesce(sum(ayes), 0) AS ayes,
        coalesce(sum(noes), 0) AS noes, bool_and(vollstaendig_ausgezaehlt) AS counted
    FROM archived_results WHERE ebene = 'bund' AND bund_id IS NOT NULL GROUP BY ALL
)
SELECT
    abstimmungstag, bund_id, geschaeftstyp, count(*) AS senders,
    count(*) FILTER (ayes > noes) AS senders_yes, count(*) FILTER (noes > ayes) AS senders_no,
    sum(ayes)::BIGINT AS yes_votes, sum(noes)::BIGINT AS no_votes,
    100 * yes_votes / nullif(yes_votes + no_votes, 0) AS yes_percent, bool_and(counted) AS complete
FROM per_sender
GROUP BY abstimmungstag, bund_id, geschaeftstyp
