-- The profile of `profiled`, a table of osm_id and text columns. The added row keeps an empty table's columns.
SELECT column_name, count(osm_id) AS n_rows, count(osm_id) - count(value) AS n_null,
    count(DISTINCT value) AS n_distinct, min(value) AS min_value, max(value) AS max_value
FROM (FROM profiled UNION ALL BY NAME SELECT NULL AS osm_id)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (osm_id))))
GROUP BY column_name
UNION ALL
SELECT 'osm_id', count(*), 0, count(DISTINCT osm_id), min(osm_id)::VARCHAR, max(osm_id)::VARCHAR FROM profiled
