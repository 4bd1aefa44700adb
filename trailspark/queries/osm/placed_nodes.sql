-- The distinct nodes with their map position.
SELECT id, lon, lat, tags, x, y
FROM (SELECT DISTINCT ON (id) * FROM osm_nodes WHERE lon IS NOT NULL AND lat IS NOT NULL), LATERAL {{map_position}}
