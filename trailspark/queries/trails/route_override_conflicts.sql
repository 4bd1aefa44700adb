WITH offers AS (
    SELECT osm_id, rel_id,
        if(network IN ('e-road', 'iwn', 'rwn'), to_json([route, name, ref, network])::VARCHAR, NULL) AS identity,
        regexp_replace(COLUMNS('^kct_(.*)'), '\A(major|local)\z', 'yes') AS '\1'
    FROM {{membership_rows}}
    WHERE osm_id IN (SELECT osm_id FROM planet_osm_line)
)
SELECT osm_id, field, count(DISTINCT value) AS n_values, count(DISTINCT rel_id) AS n_routes,
    max(rel_id) AS winner_rel_id
FROM offers UNPIVOT (value FOR field IN (identity, yellow, red, green, blue, black))
GROUP BY osm_id, field
HAVING n_values > 1
