WITH points AS (SELECT tile, nullif(elevation, -32768) AS height, x, y FROM elevation_samples, LATERAL {{map_position}})
SELECT tile, count(*) AS n_samples, count(*) - count(height) AS n_void, count(height - ground) AS n_compared,
    count(*) FILTER (abs(height - ground) > 50) AS n_spikes, avg(abs(height - ground)) AS mean_abs_m,
    sqrt(avg((height - ground) ^ 2)) AS rmse_m
FROM {{draped_points}}
GROUP BY tile
