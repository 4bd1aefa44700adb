WITH trail AS {{track_segment_rows}},
drawn AS (
    FROM {{contour_segment_rows}} JOIN (SELECT DISTINCT gid, rounded_height FROM {{contour_layers}}) USING (gid)
),
crossings AS (SELECT osm_id, gid, rounded_height FROM trail a, drawn b WHERE {{segments_cross}})
SELECT osm_id, count(gid) AS n_crossings, count(DISTINCT gid) AS n_contours,
    min(rounded_height) AS min_height, max(rounded_height) AS max_height
FROM (SELECT DISTINCT osm_id FROM trail) LEFT JOIN crossings USING (osm_id)
GROUP BY osm_id
