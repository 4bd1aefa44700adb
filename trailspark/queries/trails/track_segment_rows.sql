-- The segments of the trail pieces.
SELECT osm_id, unnest({{way_segments}}, recursive := true) FROM {{track_piece_rows}}
