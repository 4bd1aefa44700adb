-- The rows of `tagged_lines` (osm_id, way, tags) in the columns of the line table.
SELECT osm_id, way, tags['route'] AS route, tags['name'] AS name, tags['ref'] AS ref,
    tags['network'] AS network, tags['complete'] AS complete, tags['abandoned'] AS abandoned,
    tags['kct_yellow'] AS kct_yellow, tags['kct_red'] AS kct_red, tags['kct_green'] AS kct_green,
    tags['kct_blue'] AS kct_blue, tags['kct_black'] AS kct_black, tags['marked_trail'] AS marked_trail,
    tags['marked_trail_yellow'] AS marked_trail_yellow, tags['marked_trail_red'] AS marked_trail_red,
    tags['marked_trail_green'] AS marked_trail_green, tags['marked_trail_blue'] AS marked_trail_blue,
    tags['marked_trail_black'] AS marked_trail_black, tags['osmc:symbol'] AS osmc_symbol, tags['colour'] AS colour
FROM tagged_lines
