SELECT element_type, id, coalesce(sum(weight), 0)::INT AS z_order
FROM {{project_style_tags}}
LEFT JOIN (
    VALUES ('highway', 'primary', 7), ('highway', 'secondary', 6), ('highway', 'tertiary', 4),
        ('highway', 'residential', 3), ('highway', 'unclassified', 3), ('railway', 'rail', 5),
        ('bridge', 'yes', 10), ('tunnel', 'yes', -10)
) weights (tag_key, tag_value, weight) USING (tag_key, tag_value)
WHERE element_type <> 'relation'
GROUP BY ALL
