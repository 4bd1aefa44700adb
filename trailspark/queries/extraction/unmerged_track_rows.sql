-- The rows of the full trail table before routes override anything.
WITH direct AS (FROM {{candidate_rows}} WHERE osm_id > 0)
FROM direct
UNION ALL BY NAME
FROM {{member_rows}} WHERE osm_id NOT IN (SELECT osm_id FROM direct)
