WITH shapes AS (
    -- Reduces a valid line to the letter L.
    SELECT *, regexp_replace(regexp_replace(regexp_replace(lower(wkt),
        '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?', 'N', 'g'),
        '\s*N\s+N\s*', 'P', 'g'),
        '\(P(,P)+\)', 'L', 'g') AS shape
    FROM contour_wkt
),
lists AS (
    SELECT fid, unnest(regexp_extract_all(wkt, '\(([^()]*)\)', 1)) AS list
    FROM shapes
    WHERE regexp_full_match(shape, '\s*(linestring\s*L|multilinestring\s*\(\s*L(\s*,\s*L)*\s*\))\s*')
),
lines AS (
    SELECT fid, [TRY_CAST(text AS DOUBLE) FOR text IN regexp_extract_all(list, '[^\s,]+')] AS numbers,
        [{x: numbers[i], y: numbers[i + 1]} FOR i IN range(1, len(numbers), 2)] AS way
    FROM lists
),
totals AS (
    SELECT fid, count(*)::INT AS n_lines, sum(len(way))::INT AS n_points, sum({{way_length}}) AS length_m,
        min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax
    FROM (SELECT *, unnest({{way_box}}) FROM lines)
    GROUP BY fid
    HAVING bool_and(list_bool_and([coalesce(isfinite(n), false) FOR n IN numbers]))
)
SELECT fid, height, n_lines IS NOT NULL AS loaded, totals.* EXCLUDE (fid) FROM contour_wkt LEFT JOIN totals USING (fid)
