WITH touched AS (
    SELECT change_id, received_at, element_id AS node FROM osm_changes WHERE element_type = 'node'
    UNION
    SELECT change_id, received_at, unnest(list_concat(c.refs, w.refs))
    FROM osm_changes c LEFT JOIN osm_ways w ON w.id = element_id
    WHERE element_type = 'way'
),
places AS (
    SELECT change_id, received_at, lon, lat FROM touched JOIN osm_nodes ON id = node
    UNION
    SELECT change_id, received_at, lon, lat FROM osm_changes WHERE element_type = 'node' AND lon + lat IS NOT NULL
)
SELECT floor(x / 1000)::BIGINT AS tile_x, floor(y / 1000)::BIGINT AS tile_y, count(DISTINCT change_id) AS n_changes,
    min(received_at) AS first_at, max(received_at) AS last_at
FROM places, LATERAL {{map_position}}
GROUP BY ALL
