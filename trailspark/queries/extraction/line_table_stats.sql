WITH profiled AS (SELECT * EXCLUDE (way) FROM planet_osm_line)
FROM {{column_stats}}
