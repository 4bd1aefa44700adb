FROM {{scan_contours}} WHERE gid IN (SELECT gid FROM {{contour_layers}} WHERE layer = 'contours_10')
