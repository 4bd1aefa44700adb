-- Lateral: x and y in EPSG:2180 for lon and lat.
SELECT 500000 + 0.9993 * east AS x, -5300000 + 0.9993 * north AS y
FROM (SELECT 19 AS meridian), LATERAL {{gauss_kruger}}
