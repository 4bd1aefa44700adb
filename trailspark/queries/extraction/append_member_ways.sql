SELECT * EXCLUDE (way) FROM {{unmerged_track_rows}}
