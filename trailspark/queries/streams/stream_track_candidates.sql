WITH tagged_lines AS (
    SELECT if(element_type = 'way', element_id, -element_id) AS osm_id, NULL::STRUCT(x DOUBLE, y DOUBLE)[] AS way, tags
    FROM {{winning_change_rows}}
    WHERE change_type <> 'delete' AND (element_type = 'way' OR (element_type = 'relation' AND tags['type'] = 'route'))
),
planet_osm_line AS {{tags_as_line_columns}}
FROM {{track_candidates}}
