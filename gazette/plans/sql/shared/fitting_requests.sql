-- The data deliveries that name a resource of their topic's kind.
-- uses: requests
SELECT r.*
FROM requests r JOIN datasheets d ON d.identifier = r.topic AND d.is_series = r.is_series
WHERE r.has_data AND (NOT r.is_series OR r.label <> '')
