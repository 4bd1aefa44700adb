SELECT osm_id, route, network FROM {{normalized_lines}} WHERE in_network
