SELECT *, floor(xmin / 1000)::BIGINT AS cell_x, floor(ymin / 1000)::BIGINT AS cell_y
FROM (SELECT osm_id, n_points, unnest({{way_box}}) FROM {{measured_lines}})
