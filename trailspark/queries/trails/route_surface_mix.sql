WITH stretches AS (SELECT DISTINCT osm_id, way, surface AS tag, length_m AS metres FROM {{measured_lines}})
SELECT rel_id, coalesce(nullif(lower(trim(tag, ' ')), ''), 'unknown') AS surface, sum(metres) AS length_m,
    sum(metres) / sum(sum(metres)) OVER (PARTITION BY rel_id) AS share
FROM {{route_way_rows}} JOIN stretches USING (osm_id)
GROUP BY rel_id, surface
HAVING sum(metres) > 0
