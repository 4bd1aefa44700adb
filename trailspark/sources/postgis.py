"""SQL that converts a table loaded as text to spatially indexed PostGIS geometry for rendering.

Each function returns the `after_load` statements of a `Database` for one geometry type.
"""

from __future__ import annotations


def _build_alter_and_index_sql(alter_clause: str, column: str) -> list[str]:
    return [
        f"ALTER TABLE {{table}} {alter_clause}",
        f"CREATE INDEX ON {{table}} USING GIST ({column})",
        "ANALYZE {table}",
    ]


def as_points(srid: int) -> list[str]:
    """Return SQL that adds a `way` point column generated from `x` and `y`."""
    point = f"ST_SetSRID(ST_MakePoint(x, y), {srid:d})"
    return _build_alter_and_index_sql(
        f"ADD COLUMN way geometry(Point, {srid:d}) GENERATED ALWAYS AS ({point}) STORED",
        "way",
    )


def as_lines(srid: int, column: str = "way") -> list[str]:
    """Return SQL that converts a WKT column to LineStrings. Lines with fewer than two points become null."""
    line = f"CASE WHEN {column} LIKE '%,%' THEN ST_GeomFromText({column}, {srid:d}) END"
    return _build_alter_and_index_sql(
        f"ALTER COLUMN {column} TYPE geometry(LineString, {srid:d}) USING {line}",
        column,
    )


def as_polygons(srid: int) -> list[str]:
    """Return SQL that converts the WKT rings in `way` to polygons."""
    polygon = f"ST_MakePolygon(ST_GeomFromText(way, {srid:d}))"
    return _build_alter_and_index_sql(
        f"ALTER COLUMN way TYPE geometry(Polygon, {srid:d}) USING {polygon}", "way"
    )
