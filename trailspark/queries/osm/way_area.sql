SELECT id, way_area FROM {{assembled_way_rows}}
