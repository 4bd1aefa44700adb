"""Contour lines: tracing, loading, styling, reshaping and labelling."""
