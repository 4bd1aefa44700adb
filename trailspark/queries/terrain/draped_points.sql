-- The rows of `points` with the bilinear height `ground` at their x and y.
SELECT p.*,
    (sw * (50 * grid_col + 50 - x) * (50 * grid_row + 50 - y) + se * (x - 50 * grid_col) * (50 * grid_row + 50 - y)
        + nw * (50 * grid_col + 50 - x) * (y - 50 * grid_row) + ne * (x - 50 * grid_col) * (y - 50 * grid_row)
    ) / 2500 AS ground
FROM points p LEFT JOIN {{cell_rows}} ON grid_col = floor(x / 50) AND grid_row = floor(y / 50)
