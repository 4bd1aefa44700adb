WITH routes AS (
    SELECT rel_id, min(name) AS name,
        concat_ws(',', if(count(kct_yellow) > 0, 'yellow', NULL), if(count(kct_red) > 0, 'red', NULL),
            if(count(kct_green) > 0, 'green', NULL), if(count(kct_blue) > 0, 'blue', NULL),
            if(count(kct_black) > 0, 'black', NULL)) AS colours
    FROM {{relation_routes}}
    WHERE rel_id IN (SELECT id FROM planet_osm_rels)
    GROUP BY rel_id
),
shapes AS (SELECT DISTINCT osm_id, way, length_m, unnest({{way_box}}) FROM {{measured_lines}})
SELECT rel_id, name, colours,
    count(DISTINCT m.osm_id) AS n_members,
    count(m.osm_id) FILTER (s.osm_id IS NULL) AS n_missing,
    coalesce(sum(length_m), 0) AS length_m,
    min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax
FROM routes LEFT JOIN {{route_way_rows}} m USING (rel_id) LEFT JOIN shapes s ON s.osm_id = m.osm_id
GROUP BY ALL
