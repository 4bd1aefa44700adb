-- Rebuilds everything twice and compares.
WITH updated AS MATERIALIZED {{updated_element_rows}},
earlier AS (SELECT t.*, degrees FROM {{build_trail_map}} t JOIN {{assembled_way_rows}} ON id = osm_id),
later AS (
    WITH osm_nodes AS (SELECT id, lon, lat, tags, uid FROM updated WHERE element_type = 'node'),
    osm_ways AS (SELECT id, refs, tags, uid FROM updated WHERE element_type = 'way'),
    osm_relations AS (SELECT id, members, tags, uid FROM updated WHERE element_type = 'relation')
    SELECT t.*, degrees FROM {{build_trail_map}} t JOIN {{assembled_way_rows}} ON id = osm_id
)
SELECT * EXCLUDE (degrees), if(osm_id IN (SELECT osm_id FROM earlier), 'update', 'insert') AS operation
FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT * EXCLUDE (degrees), 'delete' FROM earlier WHERE osm_id NOT IN (SELECT osm_id FROM later)
