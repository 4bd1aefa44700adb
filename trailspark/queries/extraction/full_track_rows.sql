-- The full trail table with its geometry.
SELECT osm_id, way, route, name, ref, network, complete, abandoned,
    regexp_replace(COLUMNS('^kct_.*'), '\A(major|local)\z', 'yes') AS '\0', n_points, length_m
FROM {{overridden_track_rows}}
