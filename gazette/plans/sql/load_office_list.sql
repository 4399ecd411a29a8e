-- uses: settings
SELECT
    identifier, row_number() OVER (ORDER BY identifier)::INT AS agent_no,
    setting['baseUri'] || '/agent/' || identifier AS office_uri, name,
    nullif(abbreviation, '') AS abbreviation, nullif(phone_number, '') AS phone_number,
    nullif(email, '') AS email, nullif(office_at_web, '') AS office_at_web
FROM offices, settings
