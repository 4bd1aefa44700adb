"""Spatial joins: bounding boxes, nearest lines, line crossings and rings."""
