SELECT factor, floor(grid_col / factor)::INT AS block_col, floor(grid_row / factor)::INT AS block_row,
    count(*) AS n_posts, avg(elevation) AS mean_m, min(elevation) AS min_m, max(elevation) AS max_m
FROM (SELECT *, unnest([2, 4, 8, 16]) AS factor FROM {{valid_post_rows}})
GROUP BY ALL
