WITH listed AS (
    SELECT 'way' AS parent_type, id AS parent_id, 'node' AS child_type, generate_subscripts(refs, 1) AS pos,
        unnest(refs) AS ref
    FROM (SELECT DISTINCT id, refs FROM osm_ways)
    UNION ALL
    SELECT 'relation', rel_id, type, pos, ref FROM {{relation_member_rows}}
)
SELECT parent_type, parent_id, child_type, count(*) AS n_refs, count(*) - count(id) AS n_missing,
    first(ref ORDER BY pos) FILTER (id IS NULL) AS first_missing
FROM listed LEFT JOIN {{element_rows}} ON element_type = child_type AND id = ref
GROUP BY ALL
HAVING n_missing > 0
