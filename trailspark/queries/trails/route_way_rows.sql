-- The distinct members of each trail route.
SELECT DISTINCT rel_id, osm_id FROM {{explode_members}}
