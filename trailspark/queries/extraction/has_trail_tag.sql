SELECT osm_id, COLUMNS('^(kct_|marked_trail|osmc_symbol|colour)')
FROM planet_osm_line
WHERE list_count([*COLUMNS('^(kct_.*|marked_trail(_yellow|_red|_green|_blue)?|osmc_symbol|colour)$')]) > 0
