SELECT osm_id, tags['name'] AS name, tags['highway'] AS highway, tags['route'] AS route,
    tags['network'] AS network, tags['colour'] AS colour, tags['osmc:symbol'] AS osmc_symbol,
    n_style_tags, n_points, length_m
FROM {{imported_line_rows}}
