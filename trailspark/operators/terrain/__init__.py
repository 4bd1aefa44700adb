"""Digital elevation model (DEM) operators: preparation, sampling, hillshading, repair and summit analysis."""
