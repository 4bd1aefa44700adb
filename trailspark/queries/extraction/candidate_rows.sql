-- The trail candidates with their geometry.
SELECT osm_id, way, route, name, ref, network, complete, abandoned, COLUMNS('^kct_'), n_points, length_m
FROM {{normalized_lines}}
WHERE is_candidate
