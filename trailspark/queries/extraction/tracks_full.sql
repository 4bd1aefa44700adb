FROM {{extract_tracks_full}}
