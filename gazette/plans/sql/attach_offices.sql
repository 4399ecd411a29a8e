-- uses: sheet_resources, settings
WITH agents AS (
    SELECT identifier, setting['baseUri'] || '/agent/' || identifier AS uri,
        struct_pack(office_uri := uri, name, abbreviation, email, office_at_web) AS agent,
        identifier = setting['publisher'] AS publishes
    FROM offices, settings
), chosen AS (
    SELECT
        kind, topic, label,
        CASE WHEN r.topic NOTNULL THEN 'sheet' WHEN by_uri.uri NOTNULL THEN 'refreshed' ELSE 'stored' END AS source,
        CASE source WHEN 'sheet' THEN named.agent WHEN 'refreshed' THEN by_uri.agent ELSE e.creator END AS creator,
        (SELECT agent FROM agents WHERE publishes) AS publisher
    FROM catalog_entries e
    LEFT JOIN sheet_resources r USING (kind, topic, label)
    LEFT JOIN agents named ON named.identifier = r.creator_ref
    LEFT JOIN agents by_uri ON by_uri.uri = e.creator.office_uri
)
SELECT
    kind, topic, label, source AS creator_source, creator.office_uri AS creator_uri, creator.name AS creator_name,
    creator.abbreviation AS creator_abbreviation, creator.email AS creator_email, creator.office_at_web AS creator_web,
    publisher.office_uri AS publisher_uri, publisher.name AS publisher_name
FROM chosen
