-- The distinct elements of all three types.
SELECT DISTINCT ON (id) 'node' AS element_type, * FROM osm_nodes
UNION ALL BY NAME
SELECT DISTINCT ON (id) 'way' AS element_type, * FROM osm_ways
UNION ALL BY NAME
SELECT DISTINCT ON (id) 'relation' AS element_type, * FROM osm_relations
