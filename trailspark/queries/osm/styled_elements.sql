-- The elements with a style tag.
SELECT element_type, id, count(*)::INT AS n_style_tags,
    bool_or(is_polygon_key OR (tag_key = 'area' AND tag_value IN ('yes', '1'))) AS has_area_tag
FROM {{project_style_tags}}
GROUP BY ALL
