"""Distributed graph algorithms in which each task holds only a bounded portion of the graph."""
