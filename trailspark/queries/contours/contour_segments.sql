-- Going anticlockwise round a cell, a segment starts where the ground falls below the level and ends
-- where it rises: at the next such side if the centre is high, else at the previous one.
WITH levels AS (
    SELECT *, unnest(generate_series(
        10 * floor(least(sw, se, nw, ne) / 10)::INT, 10 * ceil(greatest(sw, se, nw, ne) / 10)::INT, 10))::INT AS height
    FROM {{cell_rows}}
),
sides AS (
    SELECT *, unnest([
        {side: 0, a: sw, b: se, ax: 0, ay: 0, dx: 1, dy: 0}, {side: 1, a: se, b: ne, ax: 1, ay: 0, dx: 0, dy: 1},
        {side: 2, a: ne, b: nw, ax: 1, ay: 1, dx: -1, dy: 0}, {side: 3, a: nw, b: sw, ax: 0, ay: 1, dx: 0, dy: -1}
    ], recursive := true)
    FROM levels
),
crossings AS (
    SELECT grid_col, grid_row, height, side, a >= height AS falls,
        (sw + se + nw + ne) / 4 >= height - 1e-9 AS high_centre,
        50 * (grid_col + ax + dx * (height - a) / (b - a)) AS x, 50 * (grid_row + ay + dy * (height - a) / (b - a)) AS y
    FROM sides
    WHERE (a >= height) <> (b >= height)
)
SELECT grid_col, grid_row, height, 'SENW'[f.side + 1] AS from_side, 'SENW'[t.side + 1] AS to_side,
    f.x AS x0, f.y AS y0, t.x AS x1, t.y AS y1
FROM crossings f JOIN crossings t USING (grid_col, grid_row, height)
WHERE f.falls AND NOT t.falls
QUALIFY row_number() OVER (
    PARTITION BY grid_col, grid_row, height, f.side ORDER BY (4 + if(f.high_centre, 1, -1) * (t.side - f.side)) % 4
) = 1
