-- The distinct drawable pieces of the full trail table.
SELECT DISTINCT osm_id, way FROM {{full_track_rows}} WHERE n_points >= 2
