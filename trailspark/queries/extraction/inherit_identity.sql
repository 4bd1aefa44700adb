WITH members AS {{membership_rows}},
last_route AS (
    SELECT osm_id, route, name, ref, network
    FROM members
    WHERE network IN ('e-road', 'iwn', 'rwn')
    QUALIFY row_number() OVER (
        PARTITION BY osm_id
        ORDER BY rel_id DESC, route DESC NULLS LAST, name DESC NULLS LAST, ref DESC NULLS LAST, network DESC
    ) = 1
)
FROM (SELECT DISTINCT osm_id FROM members) LEFT JOIN last_route USING (osm_id)
