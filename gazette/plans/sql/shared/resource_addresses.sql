-- The URI and landing page of every current resource.
-- uses: current_resources, settings
SELECT
    kind, topic, label, identifier,
    setting['baseUri'] || '/dataset/' || url_encode(identifier) AS resource_uri,
    setting['baseUri'] || CASE kind
        WHEN 'D' THEN setting['datasetPath']
        WHEN 'S' THEN setting['seriesPath']
        ELSE setting['seriesPath'] || url_encode(topic) || setting['issuePath']
    END || url_encode(identifier) AS landing_page,
    provisional
FROM current_resources, settings
