"""Transverse Mercator projections using the fourth-order Krüger series.

The error stays far below a millimetre within 3,000 km of the central meridian. See C. F. F. Karney,
"Transverse Mercator with an accuracy of a few nanometers", Journal of Geodesy 85(8), 2011.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trailspark.functions.expressions import with_columns_evaluated_once

# Each row holds one series coefficient, as the factors of n, n², n³ and n⁴ (n: third flattening).
_SPHERE_TO_PLANE = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
_PLANE_TO_SPHERE = (
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360),
    (0, -1 / 48, -1 / 15, 437 / 1440),
    (0, 0, -17 / 480, 37 / 840),
    (0, 0, 0, -4397 / 161280),
)
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)


@dataclass(frozen=True)
class TransverseMercator:
    """Projection parameters. Defaults to an origin on the equator and the GRS80 ellipsoid."""

    srid: int
    central_meridian: float
    scale: float
    false_easting: float
    false_northing: float
    origin_latitude: float = 0.0
    semi_major_axis: float = 6_378_137.0
    inverse_flattening: float = 298.257222101

    @property
    def third_flattening(self) -> float:
        return 1 / (2 * self.inverse_flattening - 1)

    @property
    def eccentricity(self) -> float:
        return 2 * math.sqrt(self.third_flattening) / (1 + self.third_flattening)

    @property
    def metres_per_radian(self) -> float:
        n = self.third_flattening
        return self.scale * self.semi_major_axis / (1 + n) * (1 + n**2 / 4 + n**4 / 64)

    @property
    def northing_of_equator(self) -> float:
        e = self.eccentricity
        sin_lat = math.sin(math.radians(self.origin_latitude))
        xi = math.atan(math.sinh(math.atanh(sin_lat) - e * math.atanh(e * sin_lat)))
        arc = xi + sum(
            value * math.sin(k * xi)
            for k, value in self.series(_SPHERE_TO_PLANE).items()
        )
        return self.false_northing - self.metres_per_radian * arc

    def series(self, coefficients: tuple[tuple[float, ...], ...]) -> dict[int, float]:
        """Evaluate the series coefficients for this ellipsoid, keyed by angle multiplier."""
        n = self.third_flattening
        return {
            2 * order: sum(factor * n**power for power, factor in enumerate(row, 1))
            for order, row in enumerate(coefficients, 1)
        }


# EPSG:2180, the Polish national grid and the map's default projection.
POLAND_1992 = TransverseMercator(
    srid=2180,
    central_meridian=19.0,
    scale=0.9993,
    false_easting=500_000.0,
    false_northing=-5_300_000.0,
)


def utm_zone(zone: int) -> TransverseMercator:
    """Return the projection for a northern UTM zone on the European datum, ETRS89."""
    if not 28 <= zone <= 38:
        raise ValueError(f"ETRS89 covers UTM zones 28 to 38, not {zone}.")
    return TransverseMercator(25800 + zone, 6.0 * zone - 183, 0.9996, 500_000.0, 0.0)


def from_epsg(code: int) -> TransverseMercator:
    """Resolve an EPSG code to the Polish grid or a UTM zone on ETRS89 (258xx) or WGS 84 (326xx north, 327xx south)."""
    prefix, zone = divmod(code, 100)
    if code == POLAND_1992.srid:
        return POLAND_1992
    if prefix == 258:
        return utm_zone(zone)
    if prefix in (326, 327) and 1 <= zone <= 60:
        northing = 10_000_000.0 if prefix == 327 else 0.0
        return TransverseMercator(
            code,
            6.0 * zone - 183,
            0.9996,
            500_000.0,
            northing,
            inverse_flattening=298.257223563,
        )
    raise ValueError(
        f"EPSG:{code} is not known by its code; give its parameters instead."
    )


def _sql_double(value: float) -> str:
    return f"({float(value)!r}D)"


def _sql_series(
    projection: TransverseMercator,
    coefficients: tuple[tuple[float, ...], ...],
    term: str,
) -> str:
    """Build SQL for the weighted sum of `term`, substituting 2, 4, 6 and 8 for `{k}`."""
    return " + ".join(
        f"{_sql_double(value)} * {term.format(k=k)}"
        for k, value in projection.series(coefficients).items()
    )


def project_coordinates(
    df: DataFrame, projection: TransverseMercator = POLAND_1992
) -> DataFrame:
    """Add `x` and `y` in metres, computed from `lon` and `lat` in degrees.

    With ζ = ξ + iη, the series is sin 2ζ times a cubic in cos 2ζ. Both are derived arithmetically from the
    position on the conformal sphere, which avoids two thirds of the expensive trigonometric calls.
    """
    e = _sql_double(projection.eccentricity)
    radius = _sql_double(projection.metres_per_radian)
    a2, a4, a6, a8 = projection.series(_SPHERE_TO_PLANE).values()
    p0, p1, p2, p3 = map(_sql_double, (a2 - a6, 2 * a4 - 4 * a8, 4 * a6, 8 * a8))
    # Each column may reference earlier ones. Complex numbers use two columns, `_re` and `_im`.
    temp_columns = {
        "_lon": f"radians(lon - {_sql_double(projection.central_meridian)})",
        "_isometric_lat": f"atanh(sin(radians(lat))) - {e} * atanh({e} * sin(radians(lat)))",
        "_east": "sin(_lon) / cosh(_isometric_lat)",
        "_up": "cos(_lon) / cosh(_isometric_lat)",
        "_north": "tanh(_isometric_lat)",
        "_norm": "pow(_north * _north + _up * _up, 2)",
        "_sin_re": "2 * _north * _up * (1 + _east * _east) / _norm",
        "_sin_im": "2 * _east * (_up * _up - _north * _north) / _norm",
        "_re": "(_up * _up - _north * _north) * (1 + _east * _east) / _norm",
        "_im": "-4 * _north * _up * _east / _norm",
    }
    cubic_re = f"({p0} + _re * ({p1} + _re * ({p2} + _re * {p3})) - _im * _im * ({p2} + 3 * {p3} * _re))"
    cubic_im = f"_im * ({p1} + 2 * {p2} * _re + {p3} * (3 * _re * _re - _im * _im))"
    eta = f"atanh(_east) + (_sin_re * {cubic_im} + _sin_im * {cubic_re})"
    xi = f"atan2(_north, _up) + (_sin_re * {cubic_re} - _sin_im * {cubic_im})"
    return with_columns_evaluated_once(
        df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in temp_columns.items())
        ),
        x=F.expr(f"{_sql_double(projection.false_easting)} + {radius} * ({eta})"),
        y=F.expr(f"{_sql_double(projection.northing_of_equator)} + {radius} * ({xi})"),
    ).drop(*temp_columns)


def _inverse_steps(projection: TransverseMercator) -> list[str]:
    """Build the SQL steps that convert an `(x, y)` point to `[lon, lat]`. Each reads the previous result as `_p`."""
    radius = _sql_double(projection.metres_per_radian)
    return [
        f"""named_struct(
            'xi', (_p.y - {_sql_double(projection.northing_of_equator)}) / {radius},
            'eta', (_p.x - {_sql_double(projection.false_easting)}) / {radius})""",
        f"""named_struct(
            'xi', _p.xi + ({_sql_series(projection, _PLANE_TO_SPHERE, "sin({k} * _p.xi) * cosh({k} * _p.eta)")}),
            'eta', _p.eta + ({_sql_series(projection, _PLANE_TO_SPHERE, "cos({k} * _p.xi) * sinh({k} * _p.eta)")}))""",
        "named_struct('lon', atan2(sinh(_p.eta), cos(_p.xi)), 'lat', asin(sin(_p.xi) / cosh(_p.eta)))",
        f"""array(
            {_sql_double(projection.central_meridian)} + degrees(_p.lon),
            degrees(_p.lat + ({_sql_series(projection, _CONFORMAL_TO_GEODETIC, "sin({k} * _p.lat)")})))""",
    ]


def unproject_coordinates(
    df: DataFrame, projection: TransverseMercator = POLAND_1992
) -> DataFrame:
    """Add `lon` and `lat` in degrees, computed from `x` and `y` in metres."""
    for step in ["struct(x, y)", *_inverse_steps(projection)]:
        df = with_columns_evaluated_once(df, _p=F.expr(step))
    return df.withColumns({"lon": col("_p")[0], "lat": col("_p")[1]}).drop("_p")


def unproject_line(line: str, projection: TransverseMercator = POLAND_1992) -> Column:
    """Convert the points in the column `line` to an array of `[lon, lat]` pairs."""
    for step in _inverse_steps(projection):
        line = f"transform({line}, _p -> {step})"
    return F.expr(line)
