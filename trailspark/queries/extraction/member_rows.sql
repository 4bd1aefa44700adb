-- The raw line rows of route members, with their geometry.
SELECT osm_id, way, route, name, ref, network, complete, abandoned, COLUMNS('^kct_'), n_points, length_m
FROM {{measured_lines}}
WHERE osm_id IN (SELECT osm_id FROM {{membership_rows}})
