WITH paths AS (
    SELECT DISTINCT osm_id, way FROM planet_osm_line WHERE osm_id > 0 AND highway IS NOT NULL AND len(way) >= 2
),
lone AS (SELECT p FROM (SELECT unnest(way) AS p FROM paths) GROUP BY p HAVING count(*) = 1),
ends AS (
    SELECT osm_id, p.x AS x, p.y AS y
    FROM (SELECT osm_id, unnest([way[1], way[-1]]) AS p FROM paths) JOIN lone USING (p)
),
segments AS (SELECT osm_id AS other, unnest({{way_segments}}, recursive := true) FROM paths),
near AS (
    SELECT osm_id, x, y, other, {{segment_distance}} AS distance
    FROM ends JOIN segments ON x BETWEEN least(x0, x1) - 6 AND greatest(x0, x1) + 6
    WHERE other <> osm_id AND distance <= 5
    QUALIFY distance <= min(distance) OVER (PARTITION BY osm_id, x, y) + 1e-6
)
SELECT osm_id, x, y, min(other) AS near_id, min(distance) AS distance_m FROM near GROUP BY ALL
