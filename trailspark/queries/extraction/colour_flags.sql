SELECT rel_id, COLUMNS('^kct_(.*)') IS NOT NULL AS 'has_\1', COLUMNS('^kct_(.*)') = 'bicycle' AS 'bicycle_\1'
FROM {{relation_routes}}
