-- uses: fed_resources
WITH resources AS (
    SELECT *, identifier IS NULL AS is_new, deliveries IS NOT NULL AS delivered
    FROM catalog_entries FULL JOIN fed_resources USING (kind, topic, label)
)
SELECT
    r.kind, r.topic, r.label, is_new, delivered,
    if(is_new AND r.kind = 'I', s.license_uri, r.license_uri) AS license_uri,
    if(is_new AND r.kind = 'I', s.origin, r.origin) AS origin,
    if(delivered, NULL, r.quality_summary.status) AS quality_status,
    if(delivered, NULL, r.quality_summary.errors) AS quality_errors,
    if(delivered, NULL, r.quality_summary.validated_at) AS validated_at,
    if(delivered, NULL, r.quality_summary.report_url) AS report_url
FROM resources r LEFT JOIN catalog_entries s ON s.topic = r.topic AND s.kind = 'S'
