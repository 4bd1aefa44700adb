WITH posts AS {{valid_post_rows}},
gradients AS (
    SELECT c.grid_col, c.grid_row, (e.elevation - w.elevation) / 100 AS p, (n.elevation - s.elevation) / 100 AS q
    FROM posts c
    JOIN posts e ON e.grid_col = c.grid_col + 1 AND e.grid_row = c.grid_row
    JOIN posts w ON w.grid_col = c.grid_col - 1 AND w.grid_row = c.grid_row
    JOIN posts n ON n.grid_col = c.grid_col AND n.grid_row = c.grid_row + 1
    JOIN posts s ON s.grid_col = c.grid_col AND s.grid_row = c.grid_row - 1
)
SELECT grid_col, grid_row, degrees(atan(sqrt(p * p + q * q))) AS slope_deg,
    greatest(0, (0.5 * p - 0.5 * q + sqrt(0.5)) / sqrt(1 + p * p + q * q)) AS shade
FROM gradients
