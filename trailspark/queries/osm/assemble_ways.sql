SELECT id, n_points, n_missing, closed, length_m, way[1].x AS x0, way[1].y AS y0, way[-1].x AS x1, way[-1].y AS y1
FROM {{assembled_way_rows}}
