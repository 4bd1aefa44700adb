SELECT * EXCLUDE (way) FROM {{overridden_track_rows}}
