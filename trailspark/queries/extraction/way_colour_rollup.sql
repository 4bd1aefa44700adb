SELECT osm_id, ['yes', 'bicycle'][1 + max(COLUMNS('^kct_.*') = 'bicycle')::INT] AS '\0'
FROM {{membership_rows}}
GROUP BY osm_id
