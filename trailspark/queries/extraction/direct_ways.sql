SELECT * EXCLUDE (way) FROM {{candidate_rows}} WHERE osm_id > 0
