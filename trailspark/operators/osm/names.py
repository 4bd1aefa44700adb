"""Select the point labels shown at each scale, once for the whole map so that adjacent tiles are consistent.

A label is shown unless it collides with a higher-ranked shown label, so dependency chains can be arbitrarily long.
Each iteration partitions the map into blocks and resolves the labels that do not depend on another block. Labels
they hide are then dropped, and the block boundaries shift. A task receives only the top-ranked candidates of each
grid cell, however dense the cell is.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import count, product

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    floor,
    lit,
    nullif,
    posexplode,
    row_number,
    sequence,
    struct,
    trim,
    zeroifnull,
)

from trailspark.functions.projection import (
    POLAND_1992,
    TransverseMercator,
    project_coordinates,
)
from trailspark.functions.tags import tag, parse_elevation_tag, parse_integer
from trailspark.operators.osm.extract import deduplicate_elements
from trailspark.parallel import compute_task_count
from trailspark.staging import stage_table

NAME_SCALES = (10_000, 25_000, 50_000, 100_000)

# A cell's diagonal is shorter than the clearance, and colliding labels are at most two cells apart.
_CELLS_PER_CLEARANCE = 1.5
_SEARCH_RADIUS_CELLS = 2
_MAX_CANDIDATES_PER_CELL = 16
_RANK_COLUMNS = [
    "no_population",
    "less_population",
    "no_height",
    "less_height",
    "osm_id",
]


def select_names(
    nodes: DataFrame,
    scales: Sequence[int] = NAME_SCALES,
    clearance_mm: float = 10.0,
    projection: TransverseMercator = POLAND_1992,
    block_cells: int = 128,
) -> DataFrame:
    """Return one row per `map_scale` and named node, indicating whether its label is `shown`.

    For a hidden label, `hidden_by` is the highest-ranked shown label it collides with. Labels are ranked by
    population descending, then elevation descending, then id ascending. Shown labels are at least `clearance_mm`
    apart on paper. `block_cells` is the width in cells of a task's block, and does not affect the result.
    """
    rank_metrics = parse_integer(tag("population")).cast("long"), parse_elevation_tag()
    sort_keys = [
        *(
            key
            for metric in rank_metrics
            for key in (metric.isNull(), zeroifnull(0 - metric))
        ),
        col("id"),
    ]
    named_nodes = deduplicate_elements(nodes.filter(trim(tag("name")) != ""))
    points = project_coordinates(
        named_nodes.select(
            *(key.alias(name) for key, name in zip(sort_keys, _RANK_COLUMNS)),
            tag("name"),
            "lon",
            "lat",
        ),
        projection,
    )
    points_per_scale = points.withColumn(
        "map_scale", explode(lit(sorted(set(scales))).cast("array<int>"))
    )
    candidates = stage_table(
        points_per_scale.withColumn(
            "clearance", col("map_scale") * float(clearance_mm) / 1000
        ),
        "names",
    )

    unresolved = candidates.drop("name", "lon", "lat").dropna(subset=["x", "y"])
    shown_batches = [unresolved.limit(0)]
    for iteration in count():
        if unresolved.isEmpty():
            break
        shown_batches.append(
            stage_table(
                _confirm_shown_names(
                    unresolved, block_cells, shift=iteration * block_cells * 3 // 8
                ),
                "shown",
            )
        )
        unresolved = stage_table(
            _join_within_clearance(unresolved, shown_batches[-1], "left_anti"),
            "undecided",
        )
    return (
        _join_within_clearance(
            candidates, reduce(DataFrame.unionByName, shown_batches), "left"
        )
        .groupBy("map_scale", "osm_id", "name")
        .agg(F.min("other.rank").alias("best"))
        .withColumn("hidden_by", nullif("best.osm_id", "osm_id"))
        .selectExpr(
            "map_scale", "osm_id", "name", "hidden_by IS NULL AS shown", "hidden_by"
        )
    )


def _join_within_clearance(
    candidates: DataFrame, shown: DataFrame, how: str
) -> DataFrame:
    """Join each candidate to the shown labels within its clearance, as the struct `other`.

    Shown labels are at least the clearance apart, so the join's fan-out is small.
    """
    neighbours = shown.select(
        struct(
            "map_scale", "x", "y", "clearance", struct(*_RANK_COLUMNS).alias("rank")
        ).alias("other")
    )
    for axis in "xy":
        cell_index = expr(f"floor(other.{axis} / other.clearance)")
        neighbours = neighbours.withColumn(
            f"near_{axis}", explode(sequence(cell_index - 1, cell_index + 1))
        )
    join_condition = """map_scale = other.map_scale AND floor(x / clearance) = near_x AND floor(y / clearance) = near_y
        AND hypot(x - other.x, y - other.y) < clearance"""
    return candidates.join(neighbours, expr(join_condition), how)


def _confirm_shown_names(
    unresolved: DataFrame, block_cells: int, shift: int
) -> DataFrame:
    cell_columns = {
        f"cell_{axis}": floor(col(axis) / col("clearance") * _CELLS_PER_CLEARANCE)
        + shift
        for axis in "xy"
    }
    rank_in_cell = row_number().over(
        Window.partitionBy("map_scale", *cell_columns).orderBy(*_RANK_COLUMNS)
    )
    top_candidates = (
        unresolved.withColumns(cell_columns)
        .withColumn("place", rank_in_cell)
        .filter(col("place") <= _MAX_CANDIDATES_PER_CELL)
    )
    use_single_block = compute_task_count(unresolved) == 1
    for axis in "xy":
        blocks = [
            floor((col(f"cell_{axis}") + offset) / block_cells)
            for offset in (0, -_SEARCH_RADIUS_CELLS, _SEARCH_RADIUS_CELLS)
        ]
        target_blocks = (
            array(lit(0)) if use_single_block else array_distinct(array(*blocks))
        )
        top_candidates = top_candidates.select(
            "*", posexplode(target_blocks).alias(f"guest_{axis}", f"block_{axis}")
        )
    columns = unresolved.columns
    return top_candidates.groupBy("map_scale", "block_x", "block_y").applyInArrow(
        lambda block: _resolve_block(block).select(columns), unresolved.schema
    )


def _resolve_block(block: pa.Table) -> pa.Table:
    """Return the block's own labels that are shown regardless of other blocks or candidates over the per-cell limit."""
    block = block.sort_by([(name, "ascending") for name in _RANK_COLUMNS])
    shown = {}
    unresolved = defaultdict(list)
    full_cells = set()
    shown_indices = []
    fields = ("x", "y", "clearance", "cell_x", "cell_y", "guest_x", "guest_y", "place")
    candidates = zip(*(block[field].to_pylist() for field in fields))
    for index, (
        x,
        y,
        clearance,
        cell_x,
        cell_y,
        halo_x,
        halo_y,
        rank_in_cell,
    ) in enumerate(candidates):
        nearby_cells = list(
            product(
                range(cell_x - _SEARCH_RADIUS_CELLS, cell_x + _SEARCH_RADIUS_CELLS + 1),
                range(cell_y - _SEARCH_RADIUS_CELLS, cell_y + _SEARCH_RADIUS_CELLS + 1),
            )
        )
        if not any(
            math.dist((x, y), shown[cell]) < clearance
            for cell in nearby_cells
            if cell in shown
        ):
            unresolved_neighbours = (
                other for cell in nearby_cells for other in unresolved.get(cell, ())
            )
            may_have_truncated_neighbours = any(
                cell in full_cells and cell not in shown for cell in nearby_cells
            )
            if (
                halo_x
                or halo_y
                or may_have_truncated_neighbours
                or any(
                    math.dist((x, y), other) < clearance
                    for other in unresolved_neighbours
                )
            ):
                unresolved[cell_x, cell_y].append((x, y))
            else:
                shown[cell_x, cell_y] = x, y
                shown_indices.append(index)
        if rank_in_cell == _MAX_CANDIDATES_PER_CELL:
            full_cells.add((cell_x, cell_y))
    return block.take(pa.array(shown_indices, pa.int64()))
