SELECT * EXCLUDE (way) FROM {{member_rows}}
