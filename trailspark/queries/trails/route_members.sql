SELECT rel_id, pos, m.osm_id AS way_id,
    (SELECT count(*) FROM planet_osm_line l WHERE l.osm_id = m.osm_id) AS n_line_rows,
    count(DISTINCT rel_id) OVER (PARTITION BY m.osm_id) AS n_routes
FROM {{explode_members}} m
