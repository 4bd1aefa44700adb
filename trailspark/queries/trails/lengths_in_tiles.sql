-- The length of `segments` per id and tile, by clipping each against every tile of its bounding box.
WITH columns_met AS (
    SELECT *,
        unnest(range(floor(least(x0, x1) / 1000)::BIGINT, floor(greatest(x0, x1) / 1000)::BIGINT + 1)) AS tile_x
    FROM segments
),
tiles_met AS (
    SELECT *,
        unnest(range(floor(least(y0, y1) / 1000)::BIGINT, floor(greatest(y0, y1) / 1000)::BIGINT + 1)) AS tile_y
    FROM columns_met
),
clipped AS (
    SELECT *,
        if(x0 = x1, [0, 1], list_sort([(1000 * (tile_x + side) - x0) / (x1 - x0) FOR side IN [0, 1]])) AS across,
        if(y0 = y1, [0, 1], list_sort([(1000 * (tile_y + side) - y0) / (y1 - y0) FOR side IN [0, 1]])) AS up,
        greatest(0, least(1, across[2], up[2]) - greatest(0, across[1], up[1])) AS share
    FROM tiles_met
)
SELECT tile_x, tile_y, id, sum(share * sqrt((x1 - x0) ^ 2 + (y1 - y0) ^ 2)) AS length_m
FROM clipped
GROUP BY ALL
HAVING length_m > 0.001
