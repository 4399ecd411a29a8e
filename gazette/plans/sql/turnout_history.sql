-- uses: archived_results
WITH days AS (
    SELECT
        sender_id, gemeinde_bfs_nr, abstimmungstag,
        100 * sum(stimmzettel_eingegangen) / sum(stimmberechtigte) AS turnout_percent,
        100 * sum(sum(stimmzettel_eingegangen)) OVER sender / sum(sum(stimmberechtigte)) OVER sender AS sender_percent
    FROM archived_results
    WHERE vollstaendig_ausgezaehlt AND stimmberechtigte > 0
    GROUP BY sender_id, gemeinde_bfs_nr, abstimmungstag
    WINDOW sender AS (PARTITION BY sender_id, abstimmungstag)
)
SELECT
    *, lag(turnout_percent) OVER history AS previous_percent,
    avg(turnout_percent) OVER (history ROWS 3 PRECEDING) AS recent_mean_percent
FROM days
WINDOW history AS (PARTITION BY sender_id, gemeinde_bfs_nr ORDER BY abstimmungstag)
