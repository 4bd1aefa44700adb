WITH members AS (
    SELECT id, len(list_distinct(parts)) AS n, unnest(list_distinct(parts)) AS member FROM planet_osm_rels
)
SELECT a.id AS rel_a, b.id AS rel_b, count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM members a JOIN members b ON a.member = b.member AND a.id < b.id
GROUP BY a.id, b.id, a.n, b.n
HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))
