WITH points AS (SELECT gid, height, unnest(the_geom, recursive := true) FROM contour WHERE height IS NOT NULL),
lines AS (
    SELECT gid, height, count(ground) AS n_compared, avg(height - ground) AS mean_m,
        avg(abs(height - ground)) AS mean_abs_m, [floor(min(x) / 4000), floor(min(y) / 4000)] AS district,
        floor(10 * mean_m + 1e-6) AS signed_dm, floor(10 * mean_abs_m + 1e-6) AS absolute_dm
    FROM {{draped_points}}
    GROUP BY gid, height
),
departures AS (
    SELECT *, median(signed_dm) OVER nearby AS typical_dm, signed_dm - median(signed_dm) OVER nearby AS shift,
        absolute_dm - median(absolute_dm) OVER nearby AS excess
    FROM lines
    WINDOW nearby AS (PARTITION BY district)
)
SELECT gid, height, n_compared, mean_m, mean_abs_m, typical_dm / 10 AS district_mean_m,
    abs(shift) > greatest(50, 6 * median(abs(shift)) OVER nearby)
        OR excess > greatest(50, 6 * median(abs(excess)) OVER nearby) AS is_off
FROM departures
WINDOW nearby AS (PARTITION BY district)
