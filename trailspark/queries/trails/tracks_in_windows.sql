SELECT window_id, osm_id, count(*) AS n_rows
FROM (SELECT DISTINCT * FROM map_windows WHERE xmin <= xmax AND ymin <= ymax) w
JOIN (SELECT osm_id, unnest({{way_box}}) FROM {{simple_track_rows}}) t
    ON t.xmin <= w.xmax AND w.xmin <= t.xmax AND t.ymin <= w.ymax AND w.ymin <= t.ymax
GROUP BY ALL
