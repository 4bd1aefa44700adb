SELECT osm_id, regexp_replace(COLUMNS('^kct_.*'), '\A(major|local)\z', 'yes') AS '\0' FROM {{candidate_rows}}
