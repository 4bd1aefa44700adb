SELECT * EXCLUDE (way) FROM {{candidate_rows}}
