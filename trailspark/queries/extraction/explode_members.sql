SELECT id AS rel_id, (generate_subscripts(parts, 1) - 1)::INT AS pos, unnest(parts) AS osm_id
FROM planet_osm_rels
WHERE id IN (SELECT rel_id FROM {{relation_routes}})
