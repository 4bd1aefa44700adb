SELECT gid, min_scale, max_scale, layer, height, 'DejaVu Sans Book' AS face_name, 8 AS font_size,
    '#b58000' AS fill, 1 AS halo_radius, 'line' AS placement, 40 AS max_char_angle
FROM {{style_contours}}
WHERE labelled
