SELECT floor(x / 100)::INT AS grid_col, floor(y / 100)::INT AS grid_row, avg(elevation) AS elevation,
    count(*) AS n_samples, count(DISTINCT tile) AS n_tiles
FROM elevation_samples, LATERAL {{map_position}}
WHERE elevation <> -32768
GROUP BY ALL
