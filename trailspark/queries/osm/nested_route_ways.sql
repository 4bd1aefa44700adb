WITH RECURSIVE members AS {{relation_member_rows}},
reached (root, via_id, depth) USING KEY (root, via_id) AS (
    SELECT DISTINCT id, id, 0 FROM osm_relations WHERE tags['type'] IN ('route', 'superroute')
    UNION ALL
    SELECT DISTINCT r.root, m.ref, r.depth + 1
    FROM reached r JOIN members m ON m.rel_id = r.via_id AND m.type = 'relation'
    ANTI JOIN recurring.reached seen ON seen.root = r.root AND seen.via_id = m.ref
)
SELECT DISTINCT ON (root, ref) root AS rel_id, ref AS way_id, depth, via_id
FROM reached JOIN members m ON m.rel_id = via_id AND type = 'way'
ORDER BY depth, via_id
