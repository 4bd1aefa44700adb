SELECT *, 2180 AS srid FROM {{extract_tracks_simple}}
