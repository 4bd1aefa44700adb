SELECT osm_id, name, n_points, length_m FROM {{simple_track_rows}}
