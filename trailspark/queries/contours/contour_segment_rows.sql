-- The segments of the contour table's lines.
SELECT gid, height, unnest({{way_segments}}, recursive := true) FROM (SELECT *, the_geom AS way FROM contour)
