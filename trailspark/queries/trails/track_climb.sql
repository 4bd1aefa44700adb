WITH points AS (
    SELECT osm_id, piece, generate_subscripts(way, 1) AS pos, unnest(way, recursive := true)
    FROM (SELECT *, row_number() OVER () AS piece FROM {{track_piece_rows}})
),
steps AS (SELECT *, ground - lag(ground) OVER (PARTITION BY piece ORDER BY pos) AS step FROM {{draped_points}})
SELECT osm_id, count(*) AS n_points, count(*) - count(ground) AS n_unknown,
    coalesce(sum(step) FILTER (step >= 1e-6), 0) AS ascent_m,
    coalesce(sum(-step) FILTER (step <= -1e-6), 0) AS descent_m,
    min(ground) AS min_m, max(ground) AS max_m
FROM steps
GROUP BY osm_id
