SELECT * EXCLUDE (way, highway, surface, tracktype, smoothness) FROM {{measured_lines}}
