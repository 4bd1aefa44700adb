WITH ground AS MATERIALIZED (
    SELECT osm_id, coalesce('waterway=' || tags['waterway'], 'railway=' || tags['railway']) AS obstacle,
        unnest({{way_segments}}, recursive := true)
    FROM {{imported_line_rows}}
    WHERE (tags['bridge'] <> 'no' OR tags['tunnel'] <> 'no') IS NOT TRUE
        AND osm_id NOT IN (SELECT id FROM osm_ways WHERE tags['ford'] <> 'no')
),
trail AS MATERIALIZED (FROM ground WHERE osm_id IN (SELECT osm_id FROM {{build_trail_map}}))
SELECT a.osm_id, b.osm_id AS obstacle_id, b.obstacle, count(*) AS n_crossings
FROM trail a, ground b
WHERE b.obstacle IS NOT NULL AND a.osm_id <> b.osm_id AND {{segments_cross}}
GROUP BY ALL
