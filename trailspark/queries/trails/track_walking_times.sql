WITH points AS (
    SELECT osm_id, piece, generate_subscripts(way, 1) AS pos, unnest(way, recursive := true)
    FROM (SELECT *, row_number() OVER () AS piece FROM {{track_piece_rows}})
),
steps AS (
    SELECT osm_id, sqrt((x - lag(x) OVER along) ^ 2 + (y - lag(y) OVER along) ^ 2) AS run,
        (ground - lag(ground) OVER along) / nullif(run, 0) AS grade,
        ground IS NULL OR lag(ground) OVER along IS NULL AS is_unknown,
        list_median([-1, coalesce(grade, 0), 1]) AS walked
    FROM {{draped_points}}
    WINDOW along AS (PARTITION BY piece ORDER BY pos)
)
SELECT osm_id, sum(run) AS length_m, sum(run * is_unknown::int) AS unknown_m,
    sum(60 * run / 1000 / (6 * exp(-3.5 * abs(walked + 0.05)))) AS forward_min,
    sum(60 * run / 1000 / (6 * exp(-3.5 * abs(0.05 - walked)))) AS backward_min,
    max(abs(grade)) AS max_grade
FROM steps
GROUP BY osm_id
