SELECT window_id, count(*) AS n_lines, sum(n_points)::BIGINT AS n_points
FROM (SELECT DISTINCT * FROM map_windows WHERE xmin <= xmax AND ymin <= ymax) w
JOIN (SELECT len(way) AS n_points, unnest({{way_box}}) FROM planet_osm_line) l
    ON l.xmin <= w.xmax AND w.xmin <= l.xmax AND l.ymin <= w.ymax AND w.ymin <= l.ymax
GROUP BY window_id
