WITH sights AS (
    SELECT id AS node_id, x, y,
        coalesce('tourism=' || tags['tourism'], 'amenity=' || tags['amenity'], 'historic=' || tags['historic'],
            'natural=' || tags['natural']) AS kind
    FROM {{placed_nodes}}
    WHERE kind IS NOT NULL
),
near AS (
    SELECT node_id, kind, osm_id, {{segment_distance}} AS distance
    FROM sights JOIN {{track_segment_rows}} ON x BETWEEN least(x0, x1) - 101 AND greatest(x0, x1) + 101
    WHERE distance <= 100
    QUALIFY distance <= min(distance) OVER (PARTITION BY node_id) + 1e-6
)
SELECT node_id, kind, min(osm_id) AS osm_id, min(distance) AS distance_m FROM near GROUP BY ALL
