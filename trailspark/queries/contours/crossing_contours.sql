WITH segments AS {{contour_segment_rows}}
SELECT a.gid AS gid_a, b.gid AS gid_b, a.height AS height_a, b.height AS height_b, count(*) AS n_crossings
FROM segments a, segments b
WHERE {{segments_cross}} AND a.gid - b.gid < 0 AND a.height - b.height <> 0
GROUP BY ALL
