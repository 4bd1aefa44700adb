-- The imported line table, with all tags as a map.
SELECT id AS osm_id, tags, way, degrees, n_style_tags, n_points, length_m FROM {{feature_rows}} WHERE NOT is_polygon
UNION ALL
SELECT DISTINCT ON (rel_id) -rel_id, tags, NULL, NULL, n_style_tags, 0, 0
FROM {{relation_member_rows}} JOIN {{styled_elements}} ON id = rel_id AND element_type = 'relation'
WHERE tags['type'] = 'route' AND type = 'way' AND ref IN (SELECT id FROM {{assembled_way_rows}})
