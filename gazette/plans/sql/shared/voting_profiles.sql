-- The three ratios by which municipalities are grouped.
-- uses: archived_results
WITH sums AS (
    SELECT sender_id, gemeinde_bfs_nr, coalesce(sum(COLUMNS('stimm[zr].*|stimmberechtigte$|(ja|nein)_stimmen')), 0)
    FROM archived_results WHERE geschaeftstyp = 'vorlage' AND vollstaendig_ausgezaehlt GROUP BY ALL
)
SELECT
    sender_id, gemeinde_bfs_nr,
    stimmzettel_eingegangen / nullif(stimmberechtigte, 0) AS turnout,
    ja_stimmen / nullif(ja_stimmen + nein_stimmen, 0) AS yes_share,
    stimmrechtsausweise_brieflich / nullif(stimmrechtsausweise_brieflich + stimmrechtsausweise_urne, 0) AS postal_share
FROM sums
WHERE turnout + yes_share + postal_share IS NOT NULL
