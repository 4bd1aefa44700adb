WITH segments AS (SELECT * RENAME (osm_id AS id) FROM {{track_segment_rows}})
SELECT * RENAME (id AS osm_id) FROM {{lengths_in_tiles}}
