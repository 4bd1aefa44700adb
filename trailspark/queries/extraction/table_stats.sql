WITH profiled AS (SELECT * EXCLUDE (way, n_points, length_m) FROM {{simple_track_rows}})
FROM {{column_stats}}
