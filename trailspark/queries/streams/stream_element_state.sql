SELECT element_type, element_id, change_id, version, change_type = 'delete' AS deleted, edited_at, lon, lat,
    coalesce(cardinality(tags), 0)::INT AS n_tags, n_changes
FROM {{winning_change_rows}}
JOIN (SELECT element_type, element_id, count(DISTINCT change_id) AS n_changes FROM osm_changes GROUP BY ALL)
    USING (element_type, element_id)
