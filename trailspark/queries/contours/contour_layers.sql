SELECT gid, layer, layer_order, height, rounded_height
FROM {{height_to_int}}
JOIN (
    -- The last two digits of each layer's heights.
    VALUES ('contours_10', 1, [10, 20, 30, 40, 60, 70, 80, 90]), ('contours_20', 2, [20, 40, 60, 80]),
        ('contours_50', 3, [50]), ('contours_100', 4, [0])
) layers (layer, layer_order, endings) ON list_contains(endings, abs(rounded_height % 100))
