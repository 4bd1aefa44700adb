-- Each line with its normalised colours and the three tests that select trails.
WITH decided AS (
    SELECT *,
        [coalesce(s.explicit, s.marked, if(osmc_symbol IS NULL, s.named, s.symbol)) FOR s IN says] AS kinds,
        list_count([kct_yellow, kct_red, kct_green, kct_blue, kct_black, marked_trail, marked_trail_yellow,
            marked_trail_red, marked_trail_green, marked_trail_blue, osmc_symbol, colour]) > 0 AS is_tagged,
        coalesce(route IN ('foot', 'hiking', 'horse', 'ski', 'bicycle')
            AND network IN ('e-road', 'iwn', 'rwn', 'icn', 'ncn', 'rcn', 'lcn'), false) AS in_network
    FROM {{line_conventions}}
)
SELECT * REPLACE (
        kinds[1] AS kct_yellow, kinds[2] AS kct_red, kinds[3] AS kct_green, kinds[4] AS kct_blue,
        kinds[5] AS kct_black
    ),
    list_count(kinds) > 0 AS is_coloured,
    in_network OR (is_tagged AND is_coloured) AS is_candidate
FROM decided
