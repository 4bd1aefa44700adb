SELECT n.id AS osm_id, x, y, tags['name'] AS name, tags['place'] AS place, tags['tourism'] AS tourism,
    tags['ele'] AS ele,
    CASE WHEN regexp_full_match(tags['population'], ' *[+-]?[0-9]+ *')
        THEN TRY_CAST(tags['population'] AS INT)
    END AS population,
    n_style_tags
FROM {{placed_nodes}} n JOIN {{styled_elements}} s ON s.id = n.id AND element_type = 'node'
