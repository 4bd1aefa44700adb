WITH inside AS (SELECT id FROM osm_nodes WHERE lon BETWEEN 15.55 AND 22 AND lat BETWEEN 49.62 AND 53.5),
way_refs AS (SELECT id, unnest(refs) AS ref FROM osm_ways),
kept_ways AS (SELECT id FROM way_refs WHERE ref IN (FROM inside))
SELECT 'node' AS element_type, id, 'inside' AS reason FROM inside
UNION
SELECT 'way', id, 'touches' FROM kept_ways
UNION
SELECT 'node', id, 'completes'
FROM osm_nodes
WHERE id NOT IN (FROM inside) AND id IN (SELECT ref FROM way_refs WHERE id IN (FROM kept_ways))
UNION
SELECT 'relation', rel_id, 'touches'
FROM {{relation_member_rows}}
WHERE (type = 'node' AND ref IN (FROM inside)) OR (type = 'way' AND ref IN (FROM kept_ways))
