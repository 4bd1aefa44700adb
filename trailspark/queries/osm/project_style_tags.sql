SELECT element_type, id, tag_key, tag_value, is_polygon_key FROM {{tag_rows}} WHERE is_kept
