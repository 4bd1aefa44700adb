SELECT element_type, id, changed, version, lon, lat,
    coalesce(CASE element_type WHEN 'way' THEN len(refs) WHEN 'relation' THEN len(members) END, 0)::INT AS n_refs,
    coalesce(cardinality(tags), 0)::INT AS n_tags, tags['name'] AS name
FROM {{updated_element_rows}}
