"""Operators for raw OpenStreetMap elements: import, editing, validation and relations."""
