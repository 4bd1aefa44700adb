WITH points AS (SELECT osm_id AS point_id, x, y FROM {{import_points}}),
rings AS (SELECT id AS ring_id, way, way_area FROM {{feature_rows}} WHERE is_polygon)
SELECT point_id AS node_id, ring_id AS polygon_id,
    (row_number() OVER (PARTITION BY point_id ORDER BY round(way_area, 5), ring_id))::INT AS area_rank
FROM {{points_inside_rings}} JOIN rings USING (ring_id)
