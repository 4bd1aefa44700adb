WITH rings AS (
    SELECT gid AS ring_id, height, way,
        abs(list_sum([(s.x1 - s.x0) * (s.y0 + s.y1 - 2 * way[1].y) FOR s IN {{way_segments}}])) / 2 AS area
    FROM (SELECT *, the_geom AS way FROM contour)
    WHERE height IS NOT NULL AND len(way) >= 4 AND way[1] = way[-1]
),
points AS (SELECT ring_id AS point_id, way[1].x AS x, way[1].y AS y FROM rings),
around AS (FROM {{points_inside_rings}} JOIN rings USING (ring_id))
SELECT DISTINCT ON (r.ring_id) r.ring_id AS gid, r.area AS area_m2, p.ring_id AS parent_gid,
    ['hollow', 'level', 'hill'][2 + sign(r.height - p.height)] AS kind
FROM rings r LEFT JOIN around p ON p.point_id = r.ring_id AND p.area > r.area + 1
ORDER BY round(p.area, 6), p.ring_id
