-- The distinct posts with a real height.
SELECT DISTINCT grid_col, grid_row, elevation FROM dem WHERE elevation <> -9999
