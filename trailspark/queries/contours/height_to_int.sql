-- DuckDB's cast rounds halves to even.
SELECT gid, height, TRY_CAST(height AS INT) AS rounded_height FROM contour
