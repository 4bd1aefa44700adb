SELECT map_scale, gid, layer FROM {{contour_map}}
