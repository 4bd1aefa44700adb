SELECT id AS osm_id, tags['name'] AS name, tags['building'] AS building, tags['landuse'] AS landuse,
    tags['leisure'] AS leisure, n_points, way_area
FROM {{feature_rows}}
WHERE is_polygon
