SELECT * EXCLUDE (n_tiles) FROM {{stream_dem_mosaic}}
