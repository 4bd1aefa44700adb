SELECT * EXCLUDE (way) FROM {{full_track_rows}}
