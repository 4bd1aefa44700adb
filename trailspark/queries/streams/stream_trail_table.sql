WITH updated AS MATERIALIZED {{updated_element_rows}}
FROM (
    WITH osm_nodes AS (SELECT id, lon, lat, tags, uid FROM updated WHERE element_type = 'node'),
    osm_ways AS (SELECT id, refs, tags, uid FROM updated WHERE element_type = 'way'),
    osm_relations AS (SELECT id, members, tags, uid FROM updated WHERE element_type = 'relation')
    FROM {{build_trail_map}}
)
