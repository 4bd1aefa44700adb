SELECT osm_id, coalesce(string_agg(name, ' - ' ORDER BY rel_id, name), '') AS name
FROM {{membership_rows}}
GROUP BY osm_id
