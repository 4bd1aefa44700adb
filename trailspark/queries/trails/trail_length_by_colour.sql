SELECT colour[5:] AS colour, kind,
    CASE WHEN abandoned = 'yes' THEN 'abandoned' WHEN complete = 'no' THEN 'incomplete' ELSE 'open' END AS status,
    count(DISTINCT osm_id) AS n_ways,
    sum(length_m) / 1000 AS length_km
FROM (SELECT DISTINCT * FROM {{full_track_rows}}) UNPIVOT (kind FOR colour IN (COLUMNS('^kct_')))
GROUP BY ALL
