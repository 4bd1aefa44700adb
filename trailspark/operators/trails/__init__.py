"""Operators for extracting trails and deriving datasets from trails and routes."""
