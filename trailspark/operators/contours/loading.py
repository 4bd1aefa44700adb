"""Parse and validate contour lines supplied as well-known text (WKT)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from trailspark.functions.expressions import with_columns_evaluated_once
from trailspark.functions.wkt import parse_lines


def parse_delivery(raw_contours: DataFrame) -> DataFrame:
    """Parse each row's WKT into `lines`. Invalid rows instead keep their `wkt` and get a rejection `reason`."""
    reason = expr("""CASE
        WHEN wkt IS NULL THEN 'no text'
        WHEN lines IS NULL THEN 'not two-dimensional lines of two points or more'
        WHEN exists(flatten(lines), p -> greatest(abs(p.x), abs(p.y)) = double('inf')) THEN 'number out of range'
    END""")
    validated = with_columns_evaluated_once(
        with_columns_evaluated_once(raw_contours, lines=parse_lines("wkt")),
        reason=reason,
    )
    return validated.withColumns(
        {
            "lines": expr("if(reason IS NULL, lines, NULL)"),
            "wkt": expr("if(reason IS NULL, NULL, wkt)"),
        }
    )


def loadable_lines(parsed: DataFrame) -> DataFrame:
    """Explode `parse_delivery` output to one row per line: a new `gid`, `the_geom` and source columns except `wkt`.

    `parsed` must be staged. Row order within a file is stable, so a retried task assigns the same ids.
    """
    lines = parsed.selectExpr(
        "* EXCEPT (wkt, lines, reason)", "explode(lines) AS the_geom"
    )
    return lines.select((monotonically_increasing_id() + 1).alias("gid"), "*")


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NOT NULL").drop("lines")
