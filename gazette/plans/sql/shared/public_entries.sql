-- Published datasets, and published issues of published series.
SELECT * FROM catalog_entries
WHERE publication_status = 'published' AND (
    kind = 'D'
    OR kind = 'I' AND topic IN (SELECT topic FROM catalog_entries WHERE kind = 'S' AND publication_status = 'published')
)
