WITH systems AS (
    SELECT id, x, y, 2180 AS srid FROM {{project_coordinates}}
    UNION ALL
    FROM {{project_nodes_utm}}
),
refs AS (
    SELECT id AS osm_id, generate_subscripts(refs, 1) AS pos, unnest(refs) AS node_id
    FROM (SELECT DISTINCT id, refs FROM osm_ways WHERE id IN (SELECT osm_id FROM {{build_trail_map}}))
),
points AS (
    SELECT srid, osm_id, pos, x, y, lon, lat, sqrt((x - lag(x) OVER along) ^ 2 + (y - lag(y) OVER along) ^ 2) AS step
    FROM refs JOIN systems ON systems.id = node_id JOIN (SELECT DISTINCT id, lon, lat FROM osm_nodes) n ON n.id = node_id
    WINDOW along AS (PARTITION BY srid, osm_id ORDER BY pos)
)
SELECT srid, osm_id, count(*)::INT AS n_points, arg_min(x, pos) AS x0, arg_min(y, pos) AS y0, sum(step) AS length_m,
    arg_min(lon, pos) AS lon0, arg_min(lat, pos) AS lat0
FROM points
GROUP BY ALL
