"""Bounding box intersection join, the basis for all other spatial joins.

Boxes are exploded to the grid cells they touch, then equi-joined on the cell. A pair is emitted only in
the cell containing the south-west corner of its intersection, so no deduplication is needed. A single
fixed grid would have two problems:

* Large boxes would touch too many cells. Each box is therefore assigned a grid level that fits its size,
  and each pair is joined at the coarser of its two levels.
* Dense areas would cause data skew. Skewed cells are subdivided as long as that separates their boxes,
  and any remaining skewed cells are split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit, struct

from trailspark.functions.expressions import with_columns_evaluated_once
from trailspark.functions.geometry import BOX_COLUMNS, bounding_box
from trailspark.operators.joins import (
    BLOCK_ROWS,
    blocked_join,
    count_rows_per_key,
    find_skewed_keys,
    join_lookup,
    prevent_broadcast,
)
from trailspark.staging import stage_table

_MAX_CELLS_ACROSS = 16
# A power of two, so that the cells of one grid nest in those of the next without rounding.
_GRID_STEP = 8
_MAX_SUBDIVISIONS = 4
# The cell size is infinite at this level, which is used for boxes with an infinite extent.
_COARSEST_LEVEL = 400
# Allow Spark to broadcast a side only if its row count after exploding to cells is at most this.
_BROADCAST_ROWS = 200_000
# The cell hash comes first because Spark's sort is fast only when the first key distinguishes rows.
# Grids are identified by integer levels, because a floating-point join key makes Spark repartition.
_CELL_KEYS = ("_cell_hash", "_cell_x", "_cell_y", "_level", "_left_grid", "_right_grid")


def box_join(
    left: DataFrame,
    right: DataFrame,
    cell_size: float,
    on: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per pair whose boxes (`BOX_COLUMNS`) overlap or touch and whose join keys `on` match.

    The result has all other columns of both sides. Null and inverted boxes match nothing. `cell_size`
    affects only performance, and should be close to the size of a typical box. Both inputs are read twice.
    """
    left = _with_grid_level(left, "left", cell_size)
    right = _with_grid_level(right, "right", cell_size)
    cell_counts = count_rows_per_key(
        _explode_to_cells(
            left.withColumn("_level", col("_left_grid")), "left", cell_size
        ),
        _explode_to_cells(
            right.withColumn("_level", col("_right_grid")), "right", cell_size
        ),
        [*on, "_level", "_cell_x", "_cell_y"],
    )
    # Safe to collect: there is one row per grid level in use, and each level is eight times coarser than the last.
    grid_stats = (
        cell_counts.groupBy(col("_level").alias("level"))
        .agg(
            *(
                expr(f"{agg_name}(n_{side}) AS {agg_name}_{side}")
                for agg_name in ("sum", "max")
                for side in ("left", "right")
            )
        )
        .collect()
    )
    left_grids = [grid for grid in grid_stats if grid.sum_left]
    right_grids = [grid for grid in grid_stats if grid.sum_right]
    left = _align_grid_levels(
        left, "left", "right", [grid.level for grid in right_grids], cell_size
    )
    right = _align_grid_levels(
        right, "right", "left", [grid.level for grid in left_grids], cell_size
    )
    n_left = len(right_grids) * sum(grid.sum_left for grid in grid_stats)
    n_right = len(left_grids) * sum(grid.sum_right for grid in grid_stats)
    join_keys = [*_CELL_KEYS, *on]
    if any(
        _max_pairs_per_cell(*grid_pair) > block_rows**2
        for grid_pair in product(left_grids, right_grids)
    ):
        pairs = _join_skewed_cells(left, right, join_keys, block_rows)
    elif min(n_left, n_right) > _BROADCAST_ROWS:
        pairs = left.join(prevent_broadcast(right), join_keys)
    else:
        pairs = (
            join_lookup(left, right, join_keys)
            if n_right <= n_left
            else join_lookup(right, left, join_keys)
        )
    return pairs.filter("""_left.xmin <= _right.xmax AND _right.xmin <= _left.xmax
        AND _left.ymin <= _right.ymax AND _right.ymin <= _left.ymax
        AND floor(greatest(_left.xmin, _right.xmin) / _left_size) = _cell_x
        AND floor(greatest(_left.ymin, _right.ymin) / _left_size) = _cell_y""").drop(
        "_left", "_right", "_left_size", "_right_size", *_CELL_KEYS
    )


def features_in_windows(
    features: DataFrame,
    geometry: str,
    windows: DataFrame,
    on: Sequence[str] = (),
    cell_size: float = 1000.0,
) -> DataFrame:
    """Join each window to the features whose bounding box it overlaps or touches, dropping the geometry."""
    return box_join(
        windows,
        features.withColumns(bounding_box(geometry)).drop(geometry),
        cell_size,
        on,
    )


def _with_grid_level(df: DataFrame, side: str, cell_size: float) -> DataFrame:
    """Pack the box into a struct, drop invalid boxes, and add the finest grid level that fits each box."""
    extent = f"greatest(_{side}.xmax - _{side}.xmin, _{side}.ymax - _{side}.ymin)"
    max_extent = _MAX_CELLS_ACROSS * cell_size
    level = f"if({extent} > {max_extent}, int(least({_COARSEST_LEVEL}, ceil(log({_GRID_STEP}, {extent} / {max_extent})))), 0)"
    boxes = with_columns_evaluated_once(df, **{f"_{side}": struct(*BOX_COLUMNS)}).drop(
        *BOX_COLUMNS
    )
    valid_boxes = boxes.filter(
        f"_{side}.xmin <= _{side}.xmax AND _{side}.ymin <= _{side}.ymax"
    )
    return with_columns_evaluated_once(valid_boxes, **{f"_{side}_grid": expr(level)})


def _max_pairs_per_cell(left: Row, right: Row) -> int:
    """Return an upper bound on the pairs per cell when joining two grids, rolling finer cells up into coarser ones."""
    n_left_cells, n_right_cells = (
        _GRID_STEP ** (2 * (max(left.level, right.level) - grid.level))
        for grid in (left, right)
    )
    return min(left.sum_left, left.max_left * n_left_cells) * min(
        right.sum_right, right.max_right * n_right_cells
    )


def _explode_to_cells(df: DataFrame, side: str, cell_size: float) -> DataFrame:
    """Explode each box into one row per cell it touches at grid level `_level`."""
    df = df.withColumn(f"_{side}_size", F.pow(_GRID_STEP, "_level") * cell_size)
    for axis in "xy":
        first, last = (
            f"floor(_{side}.{axis}{bound} / _{side}_size)" for bound in ("min", "max")
        )
        df = df.selectExpr("*", f"explode(sequence({first}, {last})) AS _cell_{axis}")
    return df.withColumn("_cell_hash", F.hash("_cell_x", "_cell_y"))


def _align_grid_levels(
    df: DataFrame, side: str, other_side: str, other_levels: list[int], cell_size: float
) -> DataFrame:
    replicated = df.withColumn(
        f"_{other_side}_grid", explode(lit(other_levels).cast("array<int>"))
    )
    return _explode_to_cells(
        replicated.withColumn("_level", greatest("_left_grid", "_right_grid")),
        side,
        cell_size,
    )


def _join_skewed_cells(
    left: DataFrame, right: DataFrame, join_keys: list[str], block_rows: int
) -> DataFrame:
    """Subdivide skewed cells while that more than halves their pair count, then use a blocked join for the rest."""
    skewed_cells = stage_table(
        find_skewed_keys(count_rows_per_key(left, right, join_keys), block_rows),
        "crowded_cells",
    )
    for _ in range(_MAX_SUBDIVISIONS):
        if skewed_cells.isEmpty():
            return left.join(prevent_broadcast(right), join_keys)
        subcell_counts = stage_table(
            _count_subcells(left, right, join_keys, skewed_cells), "subcells"
        )
        remaining_pairs = subcell_counts.groupBy("_parent").agg(
            expr("sum(double(n_left) * n_right) AS n_pairs")
        )
        cells_to_split = skewed_cells.withColumn("_parent", struct(*join_keys)).join(
            remaining_pairs, "_parent"
        )
        cells_to_split = stage_table(
            cells_to_split.filter("2 * n_pairs < double(n_left) * n_right"),
            "divisible_cells",
        )
        if cells_to_split.isEmpty():
            break
        left = _subdivide(left, "left", join_keys, cells_to_split)
        right = _subdivide(right, "right", join_keys, cells_to_split)
        skewed_subcells = (
            find_skewed_keys(subcell_counts, block_rows)
            .join(cells_to_split, "_parent", "left_semi")
            .drop("_parent")
        )
        skewed_cells = stage_table(
            skewed_cells.join(cells_to_split, join_keys, "left_anti").unionByName(
                skewed_subcells
            ),
            "crowded_cells",
        )
    return blocked_join(left, right, join_keys, skewed_cells, block_rows)


def _count_subcells(
    left: DataFrame, right: DataFrame, join_keys: list[str], cells: DataFrame
) -> DataFrame:
    """Run `count_rows_per_key` on the subcells of `cells`, with each parent cell's join keys as `_parent`."""

    def split_cells(df: DataFrame, side: str) -> DataFrame:
        matched = df.join(cells, join_keys, "left_semi").withColumn(
            "_parent", struct(*join_keys)
        )
        return _explode_to_subcells(matched.withColumn("_step", lit(_GRID_STEP)), side)

    return count_rows_per_key(
        split_cells(left, "left"), split_cells(right, "right"), [*join_keys, "_parent"]
    )


def _subdivide(
    df: DataFrame, side: str, join_keys: list[str], cells: DataFrame
) -> DataFrame:
    with_step = df.join(
        cells.select(*join_keys, lit(_GRID_STEP).alias("_step")), join_keys, "left"
    )
    return _explode_to_subcells(with_step.fillna(1, ["_step"]), side)


def _explode_to_subcells(df: DataFrame, side: str) -> DataFrame:
    """Split each row's cell into `_step` by `_step` subcells and return one row per subcell the box touches."""
    size_column = f"_{side}_size"
    df = df.withColumns(
        {
            size_column: expr(f"{size_column} / _step"),
            "_level": expr("_level - int(_step > 1)"),
        }
    )
    for axis in "xy":
        first = (
            f"greatest(floor(_{side}.{axis}min / {size_column}), _cell_{axis} * _step)"
        )
        last = f"least(floor(_{side}.{axis}max / {size_column}), (_cell_{axis} + 1) * _step - 1)"
        df = df.withColumn(f"_cell_{axis}", expr(f"explode(sequence({first}, {last}))"))
    return df.withColumn("_cell_hash", F.hash("_cell_x", "_cell_y")).drop("_step")
