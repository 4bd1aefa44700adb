SELECT osm_id, COLUMNS('^kct_') FROM {{normalized_lines}} WHERE is_coloured OR in_network
