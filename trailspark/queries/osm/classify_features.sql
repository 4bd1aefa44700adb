SELECT id, is_polygon FROM {{feature_rows}}
