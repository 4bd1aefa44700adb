-- One row per route row and element of its member list.
SELECT routes.*, unnest(parts) AS osm_id
FROM {{relation_routes}} routes JOIN planet_osm_rels ON id = rel_id
