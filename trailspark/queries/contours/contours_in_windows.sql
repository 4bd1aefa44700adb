SELECT window_id, gid, layer, height, width, labelled
FROM (SELECT DISTINCT * FROM map_windows WHERE xmin <= xmax AND ymin <= ymax) w
JOIN (SELECT gid, unnest({{way_box}}) FROM (SELECT gid, the_geom AS way FROM contour)) c
    ON c.xmin <= w.xmax AND w.xmin <= c.xmax AND c.ymin <= w.ymax AND w.ymin <= c.ymax
JOIN {{style_contours}} USING (gid)
WHERE min_scale <= map_scale AND map_scale < max_scale
