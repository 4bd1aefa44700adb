FROM {{extract_tracks_simple}}
