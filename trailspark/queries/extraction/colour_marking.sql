SELECT osm_id, k[1] AS yellow, k[2] AS red, k[3] AS green, k[4] AS blue, k[5] AS black
FROM (SELECT osm_id, [s.named FOR s IN says] AS k FROM {{line_conventions}})
WHERE list_count(k) > 0
