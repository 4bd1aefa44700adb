WITH tagged_lines AS {{imported_line_rows}},
planet_osm_line AS MATERIALIZED {{tags_as_line_columns}},
planet_osm_rels AS {{imported_relation_rows}}
FROM {{extract_tracks_full}}
