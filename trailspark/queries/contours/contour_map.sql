SELECT map_scale, gid, layer, s.height, stroke, width, linejoin, labelled, n_points
FROM {{style_contours}} s
JOIN unnest([5000, 10000, 25000, 50000, 100000, 200000]) scales (map_scale)
    ON min_scale <= map_scale AND map_scale < max_scale
JOIN {{scan_contours}} USING (gid)
