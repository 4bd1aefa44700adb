WITH segments AS (
    SELECT * RENAME (gid AS id) FROM {{contour_segment_rows}} WHERE gid IN (SELECT gid FROM {{contour_layers}})
)
SELECT * RENAME (id AS gid) FROM {{lengths_in_tiles}}
