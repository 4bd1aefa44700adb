SELECT id, 500000 + 0.9996 * east AS x, 0.9996 * north AS y, 25834 AS srid
FROM (SELECT DISTINCT id, lon, lat, 21 AS meridian FROM osm_nodes), LATERAL {{gauss_kruger}}
