WITH segments AS {{track_segment_rows}},
steps AS (
    SELECT osm_id, x0 AS x, y0 AS y, [x1, y1] AS neighbour FROM segments
    UNION ALL
    SELECT osm_id, x1, y1, [x0, y0] FROM segments
)
SELECT x, y, (count(DISTINCT neighbour) FILTER (neighbour <> [x, y]))::INT AS n_branches,
    count(DISTINCT osm_id)::INT AS n_ways,
    concat_ws(',', if(count(kct_yellow) > 0, 'yellow', NULL), if(count(kct_red) > 0, 'red', NULL),
        if(count(kct_green) > 0, 'green', NULL), if(count(kct_blue) > 0, 'blue', NULL),
        if(count(kct_black) > 0, 'black', NULL)) AS colours
FROM steps JOIN (SELECT DISTINCT osm_id, COLUMNS('^kct_') FROM {{full_track_rows}}) USING (osm_id)
GROUP BY x, y
HAVING n_branches >= 3
