SELECT * REPLACE (if(regexp_full_match(population, ' *[+-]?[0-9]+ *'), TRY_CAST(population AS INT), NULL) AS population)
FROM (
    SELECT id, tag_key, tag_value, (count(*) OVER (PARTITION BY id))::INT AS n_style_tags
    FROM {{project_style_tags}}
    WHERE element_type = 'node'
) PIVOT (any_value(tag_value) FOR tag_key IN (
    'addr:housenumber' AS addr_housenumber, 'aeroway', 'amenity', 'building', 'denomination', 'heritage',
    'historic', 'information', 'landuse', 'leisure', 'man_made', 'military', 'natural', 'power', 'shop', 'sport',
    'tourism', 'waterway', 'wetland', 'admin_level', 'aerialway', 'area', 'barrier', 'bicycle', 'boundary',
    'bridge', 'construction', 'disused', 'highway', 'mountain_pass', 'name', 'oneway', 'place', 'railway', 'ref',
    'religion', 'route', 'smoothness', 'surface', 'tunnel', 'type', 'wood', 'capital', 'ele', 'population'
))
