"""Nearest higher neighbour search with no distance limit.

A multi-resolution grid (pyramid) stores the highest point and bounding box of each cell. A bottom-up pass
over the cells containing a point gives an upper bound on its search radius. A top-down pass then starts at
the level matching that radius and prunes cells that have no higher point or cannot improve on the best
distance so far. Most searches start at the leaf level, and no point is compared with distant regions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    struct,
)

from trailspark.operators.joins import join_lookup
from trailspark.staging import stage_table

# Cells are 4 m at level 0 and four times wider at each level above.
_LEVELS = 13
_FINEST_CELL = 4.0
# Places all map coordinates in one top-level cell, away from the boundaries of the coarse cells.
_ORIGIN = -_FINEST_CELL * 4 ** (_LEVELS - 1) / 3
_POINTS_PER_LEAF = 64

_CELL_KEYS = ["cell_x", "cell_y", "level"]
_SITE_COLUMNS = ["x", "y", "height"]
_DISTANCE_TO_TOP_SQL = "hypot(top.x - x, top.y - y)"


def nearest_higher(points: DataFrame) -> DataFrame:
    """Add the `higher_id` and `distance_m` of each point's nearest higher neighbour, or null if there is none.

    `points` must have `id`, `x`, `y` and `height`. Distance ties are broken by the smallest id.
    """
    points = stage_table(points, "points")
    sites = points.groupBy(*_SITE_COLUMNS).agg(F.min("id").alias("id"))
    pyramid, levels = _build_pyramid(sites)
    query_sites = stage_table(_with_search_radius(sites, pyramid, levels), "seekers")
    targets = _assign_cells(sites, levels[:1]).select(
        *_CELL_KEYS, struct(*sites.columns).alias("other")
    )
    nearest = (
        _leaves_to_search(query_sites, pyramid, levels[0])
        .join(targets, _CELL_KEYS)
        .filter("other.height > height")
        .groupBy(*_SITE_COLUMNS)
        .agg(
            expr(
                "min(struct(hypot(other.x - x, other.y - y) AS distance_m, other.id AS higher_id)) AS best"
            )
        )
    )
    return join_lookup(points, nearest, _SITE_COLUMNS, "left").select(
        *points.columns, "best.higher_id", "best.distance_m"
    )


def _build_pyramid(sites: DataFrame) -> tuple[DataFrame, range]:
    """Return the cells of all levels and the range to search, from leaf (few sites per cell) to root (one cell)."""
    cells = stage_table(
        _assign_cells(sites, range(_LEVELS))
        .groupBy(*_CELL_KEYS)
        .agg(
            count("*").alias("n_sites"),
            F.max(struct("height", "x", "y")).alias("top"),
            *(
                expr(f"{bound}({axis}) AS {axis}{bound}")
                for axis in "xy"
                for bound in ("min", "max")
            ),
        ),
        "pyramid",
    )
    level_stats = cells.groupBy("level").agg(count("*"), F.max("n_sites")).collect()
    root_level = min(
        (level for level, n_cells, _ in level_stats if n_cells == 1),
        default=_LEVELS - 1,
    )
    leaf_level = max(
        (
            level
            for level, _, max_sites in level_stats
            if max_sites <= _POINTS_PER_LEAF and level <= root_level
        ),
        default=0,
    )
    return cells, range(leaf_level, root_level + 1)


def _with_search_radius(
    sites: DataFrame, pyramid: DataFrame, levels: range
) -> DataFrame:
    """Return sites that have a higher neighbour, with a radius `reach` that covers it and the matching `level`."""
    level = ceil(log(4.0, greatest(col("reach") / _FINEST_CELL, lit(1.0))))
    return (
        _assign_cells(sites, levels)
        .join(pyramid, _CELL_KEYS)
        .filter("top.height > height")
        .groupBy("id", *_SITE_COLUMNS)
        .agg(expr(f"min({_DISTANCE_TO_TOP_SQL}) AS reach"))
        .withColumn(
            "level", least(greatest(level, lit(levels[0])), lit(levels[-1])).cast("int")
        )
    )


def _leaves_to_search(
    query_sites: DataFrame, pyramid: DataFrame, leaf_level: int
) -> DataFrame:
    """Return the cells at `leaf_level` that could contain each query site's nearest higher neighbour."""
    start_cells = query_sites
    for axis in "xy":
        first, last = (
            _cell_index(col(axis) + sign * (col("reach") + 1e-6)) for sign in (-1, 1)
        )
        start_cells = start_cells.withColumn(
            f"cell_{axis}", explode(sequence(first, last))
        )

    def prune_cells(candidates: DataFrame) -> DataFrame:
        return (
            candidates.join(pyramid, _CELL_KEYS)
            .filter("top.height > height")
            .withColumn(
                "reach",
                least(
                    "reach",
                    F.min(expr(_DISTANCE_TO_TOP_SQL)).over(Window.partitionBy("id")),
                ),
            )
            .filter(
                "hypot(greatest(xmin - x, x - xmax, 0), greatest(ymin - y, y - ymax, 0)) <= reach"
            )
            .select("id", *_SITE_COLUMNS, "reach", *_CELL_KEYS)
        )

    max_start_level = query_sites.agg(
        coalesce(F.max("level"), lit(leaf_level))
    ).first()[0]
    candidates = prune_cells(start_cells.filter(col("level") == max_start_level))
    for level in range(max_start_level - 1, leaf_level - 1, -1):
        candidates = prune_cells(
            _expand_to_subcells(candidates).unionByName(
                start_cells.filter(col("level") == level)
            )
        )
    return candidates


def _cell_index(coordinate: Column) -> Column:
    return floor((coordinate - _ORIGIN) / (_FINEST_CELL * F.pow(4.0, "level")))


def _assign_cells(sites: DataFrame, levels: range) -> DataFrame:
    return sites.withColumn("level", explode(lit(list(levels)))).withColumns(
        {f"cell_{axis}": _cell_index(col(axis)) for axis in "xy"}
    )


def _expand_to_subcells(candidates: DataFrame) -> DataFrame:
    candidates = candidates.withColumn("level", col("level") - 1)
    for column in ("cell_x", "cell_y"):
        candidates = candidates.withColumn(
            column, expr(f"explode(sequence(4 * {column}, 4 * {column} + 3))")
        )
    return candidates
