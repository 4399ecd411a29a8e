-- The archive without copies, with the yes and no of every kind of vote.
SELECT DISTINCT
    *,
    if(geschaeftstyp = 'stichfrage', stichfrage_hauptvorlage_stimmen, ja_stimmen) AS ayes,
    if(geschaeftstyp = 'stichfrage', stichfrage_gegenvorschlag_stimmen, nein_stimmen) AS noes
FROM vote_archive
