WITH decisions AS (SELECT osm_id, unnest(says) AS s, unnest(kinds) AS kind FROM {{normalized_lines}})
SELECT s.colour AS colour,
    CASE
        WHEN s.kct IS NOT NULL THEN 'kct'
        WHEN s.explicit IS NOT NULL THEN 'marked_trail_colour'
        WHEN s.marked IS NOT NULL THEN 'marked_trail'
        WHEN s.symbol IS NOT NULL THEN 'osmc_symbol'
        ELSE 'colour'
    END AS convention,
    kind,
    count(DISTINCT osm_id) FILTER (osm_id > 0) AS n_ways,
    count(DISTINCT osm_id) FILTER (osm_id < 0) AS n_routes
FROM decisions
WHERE kind IS NOT NULL
GROUP BY ALL
