"""Table sources and sinks: folders, databases, XML extracts and GeoJSON."""
