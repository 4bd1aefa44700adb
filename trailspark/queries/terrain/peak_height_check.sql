WITH points AS {{peak_rows}}
SELECT id, ele_m, ground AS dem_m,
    CASE
        WHEN ele IS NULL THEN 'no_ele'
        WHEN ele_m IS NULL THEN 'bad_ele'
        WHEN ground IS NULL THEN 'no_dem'
        WHEN abs(ele_m - ground) > 30 THEN 'off'
        ELSE 'ok'
    END AS status
FROM {{draped_points}}
