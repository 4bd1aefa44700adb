-- The pairs of `points` (point_id, x, y) and `rings` (ring_id, way) with the point strictly inside.
SELECT point_id, ring_id
FROM (
    SELECT point_id, ring_id, x, y, unnest({{way_segments}}, recursive := true)
    FROM points JOIN (SELECT ring_id, way, unnest({{way_box}}) FROM rings)
        ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax
)
GROUP BY point_id, ring_id
HAVING count(*) FILTER ((x0 > x) <> (x1 > x) AND y < y0 + (x - x0) / (x1 - x0) * (y1 - y0)) % 2 = 1
    AND min({{segment_distance}}) > 0
