-- The line table with each row's point count and length.
SELECT *, coalesce(len(way), 0)::INT AS n_points, {{way_length}} AS length_m FROM planet_osm_line
