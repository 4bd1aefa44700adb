WITH colours AS (
    SELECT osm_id, colour[5:] AS colour, max(kind) AS kind
    FROM {{full_track_rows}} UNPIVOT (kind FOR colour IN (COLUMNS('^kct_')))
    GROUP BY ALL
)
SELECT *, lane - (n_lanes - 1) / 2 AS lane_offset
FROM (
    SELECT *,
        (row_number() OVER (
            PARTITION BY osm_id ORDER BY list_position(['yellow', 'red', 'green', 'blue', 'black'], colour)
        ) - 1)::INT AS lane,
        (count(*) OVER (PARTITION BY osm_id))::INT AS n_lanes
    FROM colours
)
