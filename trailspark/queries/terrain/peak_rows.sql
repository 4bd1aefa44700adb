-- The mapped peaks with their tagged height as a number.
SELECT id, x, y, tags['ele'] AS ele,
    CASE WHEN regexp_full_match(trim(ele, ' '), '-?[0-9]+([.,][0-9]+)?( ?m)?')
        THEN TRY_CAST(replace(trim(ele, ' m'), ',', '.') AS DOUBLE)
    END AS ele_m
FROM {{placed_nodes}}
WHERE tags['natural'] = 'peak'
