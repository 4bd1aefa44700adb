-- The ways with at least two known nodes, with their points in metres and in degrees.
WITH ways AS (SELECT DISTINCT ON (id) * FROM osm_ways),
points AS (
    SELECT w.id, list({x: x, y: y} ORDER BY pos) AS way, list([lon, lat] ORDER BY pos) AS degrees
    FROM (SELECT id, generate_subscripts(refs, 1) AS pos, unnest(refs) AS ref FROM ways) w
    JOIN {{placed_nodes}} n ON n.id = ref
    GROUP BY w.id
    HAVING count(*) >= 2
)
SELECT id, tags, way, degrees, len(way)::INT AS n_points, (len(refs) - len(way))::INT AS n_missing,
    len(way) >= 4 AND way[1] = way[-1] AS closed,
    {{way_length}} AS length_m,
    CASE WHEN closed
        THEN abs(list_sum([(s.x1 - s.x0) * (s.y0 + s.y1 - 2 * way[1].y) FOR s IN {{way_segments}}])) / 2
    END AS way_area
FROM ways JOIN points USING (id)
