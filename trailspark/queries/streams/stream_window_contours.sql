SELECT to_timestamp(3600 * floor(epoch(requested_at) / 3600)) AS hour_start, layer,
    count(DISTINCT window_id) AS n_windows, count(*) AS n_lines, sum(n_points)::BIGINT AS n_points
FROM {{contours_in_windows}}
JOIN (SELECT DISTINCT window_id, requested_at FROM map_windows) USING (window_id)
JOIN {{scan_contours}} USING (gid)
GROUP BY ALL
