WITH lengths AS (
    SELECT osm_id, sum(length_m) AS length_m
    FROM (SELECT DISTINCT osm_id, way, length_m FROM {{measured_lines}})
    GROUP BY osm_id
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY rel_id) AS n FROM {{route_way_rows}} JOIN lengths USING (osm_id)
)
SELECT a.rel_id AS rel_a, b.rel_id AS rel_b, count(*) AS n_shared, sum(a.length_m) AS shared_m,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM members a JOIN members b ON a.osm_id = b.osm_id AND a.rel_id < b.rel_id
GROUP BY a.rel_id, b.rel_id, a.n, b.n
