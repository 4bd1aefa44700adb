SELECT DISTINCT grid_col, grid_row, grid_col - 250400 // 50 AS col_offset, grid_row - 200300 // 50 AS row_offset,
    nullif(elevation, -9999) AS elevation
FROM dem
WHERE 50 * grid_col BETWEEN 250400 AND 700000 AND 50 * grid_row BETWEEN 200300 AND 650000
