WITH views (map_scale, west, south, east, north) AS (
    VALUES (10000, 250400, 200400, 251200, 201200), (25000, 251000, 201000, 258000, 206000),
        (100000, 254000, 204000, 310000, 260000)
),
features AS (
    SELECT map_scale, layer, gid AS feature_id, m.height, NULL AS name, the_geom AS way
    FROM {{contour_map}} m JOIN contour USING (gid)
    UNION ALL
    SELECT DISTINCT map_scale, 'tracks', osm_id, NULL, name, way FROM {{simple_track_rows}}, views
),
steps AS (SELECT * EXCLUDE (way), unnest({{way_segments}}, recursive := true) FROM features JOIN views USING (map_scale)),
shares AS (
    SELECT *, (west - x0) / nullif(x1 - x0, 0) AS w, (east - x0) / nullif(x1 - x0, 0) AS e,
        (south - y0) / nullif(y1 - y0, 0) AS s, (north - y0) / nullif(y1 - y0, 0) AS n,
        greatest(0, least(1, greatest(w, e), greatest(s, n)) - greatest(0, least(w, e), least(s, n))) AS inside
    FROM steps
    WHERE least(x0, x1) <= east AND greatest(x0, x1) >= west AND least(y0, y1) <= north AND greatest(y0, y1) >= south
)
SELECT map_scale, layer, feature_id, height, name, sum(inside * sqrt((x1 - x0) ^ 2 + (y1 - y0) ^ 2)) AS length_m
FROM shares
GROUP BY ALL
HAVING length_m > 0.001
