SELECT
    identifier, row_number() OVER (ORDER BY identifier) AS basket_no,
    'b_' || sha256(identifier)[:24] AS basket_id, 'd_' || sha256(identifier)[:24] AS object_id,
    is_series, title, description, modified,
    coalesce(array_to_string([coalesce(k, '') FOR k IN keywords], '|'), '') AS keywords,
    coalesce(array_to_string([coalesce(a.name, '') FOR a IN attributes], '|'), '') AS attribute_names,
    coalesce(array_to_string([coalesce(i.issue_label, '') FOR i IN issues], '|'), '') AS issue_labels,
    coalesce(list_sum([len(i.attributes) FOR i IN issues]), 0)::INT AS issue_attribute_count
FROM datasheets
