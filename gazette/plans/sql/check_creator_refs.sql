SELECT identifier AS topic, creator_ref, publication_status, creator_ref IN (SELECT identifier FROM offices) AS known
FROM datasheets
