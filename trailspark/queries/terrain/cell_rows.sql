-- The cells with four valid posts.
WITH posts AS {{valid_post_rows}}
SELECT a.grid_col, a.grid_row, a.elevation AS sw, b.elevation AS se, c.elevation AS nw, d.elevation AS ne
FROM posts a
JOIN posts b ON b.grid_col = a.grid_col + 1 AND b.grid_row = a.grid_row
JOIN posts c ON c.grid_col = a.grid_col AND c.grid_row = a.grid_row + 1
JOIN posts d ON d.grid_col = a.grid_col + 1 AND d.grid_row = a.grid_row + 1
