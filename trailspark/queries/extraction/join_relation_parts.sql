SELECT * EXCLUDE (id) FROM {{relation_routes}} JOIN {{scan_relations}} ON id = rel_id
