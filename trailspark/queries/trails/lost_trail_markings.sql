SELECT osm_id,
    CASE
        WHEN marked_trail_black IS NOT NULL THEN 'black_only'
        WHEN osmc_symbol IS NOT NULL THEN 'unknown_symbol'
        WHEN route IS NULL THEN 'no_route'
        WHEN marked_trail = 'red' AND route = 'bicycle' THEN 'red_bicycle'
        ELSE 'unknown_colour'
    END AS reason,
    min(coalesce(marked_trail_black, osmc_symbol, marked_trail, colour)) AS tag_value
FROM {{normalized_lines}}
WHERE NOT is_candidate AND list_count([*COLUMNS('^(marked_trail.*|osmc_symbol|colour)$')]) > 0
GROUP BY ALL
