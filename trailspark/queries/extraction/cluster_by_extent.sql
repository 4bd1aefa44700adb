SELECT *, floor(xmin / 1000)::BIGINT AS cell_x, floor(ymin / 1000)::BIGINT AS cell_y,
    if(xmax - xmin < 64000 AND ymax - ymin < 64000, floor(xmin / 64000)::BIGINT, NULL) AS sheet_x,
    if(xmax - xmin < 64000 AND ymax - ymin < 64000, floor(ymin / 64000)::BIGINT, NULL) AS sheet_y
FROM (SELECT osm_id, unnest({{way_box}}) FROM {{simple_track_rows}})
