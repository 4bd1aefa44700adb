SELECT gid, layer, height, min_scale, max_scale, '#b58000' AS stroke, width::DOUBLE AS width, linejoin, labelled
FROM {{contour_layers}}
JOIN (
    VALUES ('contours_10', 5000, 25000, 0.5, NULL, false), ('contours_20', 25000, 50000, 0.5, 'round', false),
        ('contours_50', 5000, 25000, 0.6, 'round', true), ('contours_50', 50000, 200000, 0.6, 'round', false),
        ('contours_100', 5000, 50000, 1.2, 'round', true), ('contours_100', 50000, 200000, 1.0, 'round', true)
) rules (layer, min_scale, max_scale, width, linejoin, labelled) USING (layer)
