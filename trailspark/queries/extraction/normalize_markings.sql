SELECT osm_id, COLUMNS('^kct_') FROM {{normalized_lines}}
