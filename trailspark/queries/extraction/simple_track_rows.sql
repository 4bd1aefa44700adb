-- The simple trail table with its geometry.
SELECT osm_id, way, names.name, colours.* EXCLUDE (osm_id), n_points, length_m
FROM {{measured_lines}}
JOIN {{way_route_names}} names USING (osm_id)
JOIN {{way_colour_rollup}} colours USING (osm_id)
