-- uses: archived_results
SELECT
    sender_id, abstimmungstag, geschaeftsgruppe_id,
    (sum(margin) FILTER (geschaeftstyp = 'vorlage'))::BIGINT AS proposal_margin,
    (sum(margin) FILTER (geschaeftstyp = 'gegenvorschlag'))::BIGINT AS counter_margin,
    (sum(margin) FILTER (geschaeftstyp = 'stichfrage'))::BIGINT AS tie_break_margin,
    CASE
        WHEN proposal_margin > 0 AND counter_margin > 0 THEN
            CASE sign(tie_break_margin) WHEN 1 THEN 'proposal' WHEN -1 THEN 'counter_proposal' ELSE 'undecided' END
        WHEN proposal_margin > 0 THEN 'proposal'
        WHEN counter_margin > 0 THEN 'counter_proposal'
        ELSE 'neither'
    END AS outcome
FROM (SELECT *, coalesce(ayes, 0) - coalesce(noes, 0) AS margin FROM archived_results)
GROUP BY sender_id, abstimmungstag, geschaeftsgruppe_id
HAVING bool_or(geschaeftstyp IN ('gegenvorschlag', 'stichfrage'))
