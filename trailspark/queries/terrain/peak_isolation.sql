WITH peaks AS (FROM {{peak_rows}} WHERE ele_m IS NOT NULL)
SELECT DISTINCT ON (a.id) a.id, a.ele_m, b.id AS higher_id, sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS isolation_m
FROM peaks a LEFT JOIN peaks b ON b.ele_m > a.ele_m
ORDER BY isolation_m, higher_id
