SELECT -osm_id AS rel_id, * EXCLUDE (osm_id) FROM {{track_candidates}} WHERE osm_id < 0
