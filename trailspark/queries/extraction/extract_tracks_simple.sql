SELECT * EXCLUDE (way) FROM {{simple_track_rows}}
