-- Every tag of every distinct element, and what the style makes of it.
SELECT *,
    tag_key IN ('addr:housenumber', 'aeroway', 'amenity', 'building', 'denomination', 'heritage', 'historic',
        'information', 'landuse', 'leisure', 'man_made', 'military', 'natural', 'power', 'shop', 'sport',
        'tourism', 'waterway', 'wetland') AS is_polygon_key,
    (tag_key, tag_value) <> ('natural', 'coastline') AND (
        is_polygon_key
        OR tag_key IN ('admin_level', 'aerialway', 'area', 'barrier', 'bicycle', 'boundary', 'bridge',
            'construction', 'disused', 'highway', 'mountain_pass', 'name', 'oneway', 'place', 'railway', 'ref',
            'religion', 'route', 'smoothness', 'surface', 'tunnel', 'type', 'wood')
        OR if(element_type = 'node',
            tag_key IN ('capital', 'ele', 'population'),
            tag_key IN ('abandoned', 'colour', 'complete', 'iwn', 'marked_trail', 'network', 'osmc:symbol', 'tracktype')
                OR regexp_full_match(tag_key, '(kct|marked_trail)_(yellow|red|green|blue|black)'))
    ) AS is_kept
FROM (
    SELECT element_type, id, uid, unnest(map_keys(tags)) AS tag_key, unnest(map_values(tags)) AS tag_value
    FROM {{element_rows}}
)
