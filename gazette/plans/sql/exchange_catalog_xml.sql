SELECT
    kind, topic, label, 100 + row_number() OVER (ORDER BY topic, kind, label) AS sequence_no,
    nullif(identifier, '') AS identifier, nullif(title, '') AS title,
    nullif(publication_status, '') AS publication_status, issued, modified, nullif(license_uri, '') AS license_uri,
    nullif(creator.name, '') AS creator_name, structure_summary.object_count,
    coalesce(array_to_string([coalesce(k, '') FOR k IN keywords], '|'), '') AS keywords,
    coalesce(array_to_string([coalesce(a.name, '') FOR a IN attributes], '|'), '') AS attribute_names,
    coalesce(array_to_string([coalesce(d.download_url, '') FOR d IN distributions], '|'), '') AS download_urls
FROM catalog_entries
