SELECT osm_id, route, name, network FROM {{import_lines}} WHERE osm_id < 0
