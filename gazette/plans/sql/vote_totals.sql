-- uses: archived_results
SELECT
    sender_id, abstimmungstag, geschaeft_id, geschaeftstyp,
    count(*) AS municipalities, count(*) FILTER (vollstaendig_ausgezaehlt) AS counted,
    sum(stimmberechtigte)::BIGINT AS voters, sum(stimmzettel_eingegangen)::BIGINT AS ballots,
    sum(ayes)::BIGINT AS yes_votes, sum(noes)::BIGINT AS no_votes, sum(stimmen_ohne_antwort)::BIGINT AS unanswered,
    100 * ballots / nullif(voters, 0) AS turnout_percent,
    100 * yes_votes / nullif(yes_votes + no_votes, 0) AS yes_percent
FROM archived_results
GROUP BY sender_id, abstimmungstag, geschaeft_id, geschaeftstyp
