-- The results that were still out at noon on each sender's latest day, beside their vote's early share.
-- uses: archived_results
WITH latest AS (
    SELECT *, (timezone('UTC', freigegeben_am) < abstimmungstag + TIME '12:00') IS TRUE AS early
    FROM archived_results
    WHERE vollstaendig_ausgezaehlt AND ja_stimmen + nein_stimmen > 0
    QUALIFY abstimmungstag = max(abstimmungstag) OVER (PARTITION BY sender_id)
), early_shares AS (
    SELECT sender_id, geschaeft_id, sum(ja_stimmen) / sum(ja_stimmen + nein_stimmen) AS early_share
    FROM latest WHERE early GROUP BY ALL
)
SELECT
    sender_id, abstimmungstag, geschaeft_id, gemeinde_bfs_nr, early_share,
    ja_stimmen / (ja_stimmen + nein_stimmen) AS actual_share
FROM latest JOIN early_shares USING (sender_id, geschaeft_id)
WHERE NOT early
