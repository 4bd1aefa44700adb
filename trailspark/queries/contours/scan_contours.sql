SELECT gid, height, coalesce(len(way), 0)::INT AS n_points, {{way_length}} AS length_m
FROM (SELECT *, the_geom AS way FROM contour)
