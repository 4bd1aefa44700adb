"""Merge line pieces end to end into chains and rings.

Linking uses only ids and sizes; geometry is shuffled once, at the end. Each task orders the pieces
in its partition into fragments. Fragments that continue in another partition are then linked
recursively as pieces, so a chain of any length needs only a few passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lag,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from trailspark.functions.geometry import (
    first_point,
    last_point,
    line_length,
    spatial_sort_key,
)
from trailspark.parallel import (
    Arrays,
    partition_by_range,
    map_partitions,
    compute_task_count,
)
from trailspark.staging import stage_table

# Longer lines are split across multiple rows to keep row and group sizes bounded.
SEGMENTS_PER_PART = 100_000

NO_JOINT = -1

_POSITION_COLUMNS = (
    "id",
    "chain",
    "offset",
    "reversed",
    "closed",
    "chain_rank",
    "chain_size",
    "chain_anchor",
)
_FRAGMENT_SCHEMA = """
    id long, chain long, offset long, reversed boolean, closed boolean, chain_rank long, chain_size long,
    chain_anchor long, chain_head long, chain_tail long, size long, place long
"""


def merge_lines(
    pieces_df: DataFrame,
    geometry_col: str,
    same: Sequence[str],
    rank: Column,
    *,
    ends: tuple[Column, Column] | None = None,
    summaries: Sequence[Column] = (),
    finished_rings: Column | None = None,
    segments_per_part: int = SEGMENTS_PER_PART,
) -> DataFrame:
    """Merge line pieces wherever exactly two endpoints match, grouped by the columns in `same`.

    Each piece must have at least two points. The join keys are its first and last points, unless overridden
    by `ends`. A line takes the direction of its lowest-`rank` piece, and a ring starts with that piece.

    The result has the `same` columns, `line_id`, `line_rank` (the minimum rank), `closed`, `part`, a unique
    `part_id`, `n_pieces`, `geometry_col` and the `summaries` aggregates. Each line is one row with `part` 0,
    unless it exceeds `segments_per_part`; it is then split into parts in ascending order that share endpoints.
    Pieces matching `finished_rings` pass through without a shuffle and have null summaries.
    """
    head, tail = ends or (first_point(geometry_col), last_point(geometry_col))
    helper_columns = {
        "_id": monotonically_increasing_id(),
        "_ends": array(head, tail),
        "_rank": rank.cast("long"),
        "_size": (F.size(geometry_col) - 1).cast("long"),
        "_place": spatial_sort_key(f"{geometry_col}[0].x", f"{geometry_col}[0].y"),
    }
    pieces_df = stage_table(pieces_df.withColumns(helper_columns), "pieces")
    rings_df = None
    if finished_rings is not None:
        pieces_df, rings_df = pieces_df.filter(~finished_rings), pieces_df.filter(
            finished_rings
        )
    metadata_df = pieces_df.selectExpr(
        "_id AS id", "_rank AS rank", "_size AS size", "0L AS anchor", "_place AS place"
    )
    linked_df = metadata_df.join(_assign_joint_ids(pieces_df, same), "id")
    positions_df = _link_pieces(
        linked_df, depth=0, max_tasks_by_place=float("inf")
    ).selectExpr(
        "id AS _id",
        "chain AS _chain",
        "chain_rank AS _chain_rank",
        "closed AS _closed",
        "reversed AS _reversed",
        "if(closed, pmod(offset - chain_anchor, chain_size), offset) AS _offset",
    )
    points_sql = f"""sort_array(collect_list(named_struct(
        'offset', _offset, 'points', if(_reversed, reverse({geometry_col}), {geometry_col})))).points"""
    lines_df = (
        pieces_df.join(positions_df, "_id", "left")
        .groupBy(
            expr("coalesce(_chain, _id) AS line_id"),
            *same,
            expr("coalesce(_chain_rank, _rank) AS line_rank"),
            expr("coalesce(_closed, false) AS closed"),
            expr(f"int(coalesce(_offset, 0) div {segments_per_part}) AS part"),
        )
        .agg(
            F.min("_id").alias("part_id"),
            count("*").alias("n_pieces"),
            expr(
                f"flatten(transform({points_sql}, (p, i) -> if(i = 0, p, slice(p, 2, size(p))))) AS {geometry_col}"
            ),
            *summaries,
        )
    )
    if rings_df is None:
        return lines_df
    ring_exprs = (
        "_id AS line_id",
        "_rank AS line_rank",
        "true AS closed",
        "0 AS part",
        "_id AS part_id",
        "1L AS n_pieces",
    )
    return lines_df.unionByName(
        rings_df.selectExpr(*ring_exprs, *same, geometry_col), allowMissingColumns=True
    )


def with_part_context(
    lines_df: DataFrame, geometry_col: str, line_id_col: str
) -> DataFrame:
    """Enrich each `merge_lines` row with context from the other parts that share its `line_id_col`.

    Adds `length_before` (the total length of preceding parts) and `point_before` and `point_after` (the nearest
    distinct points on either side, wrapping around for rings). Single-part lines get 0 and nulls.
    `lines_df` is read twice, so its ids must be stable.
    """
    points = col(geometry_col)
    metadata_df = lines_df.select(
        line_id_col,
        "part",
        "closed",
        line_length(points).alias("length"),
        first_point(F.filter(points, lambda point: point != points[0])).alias("second"),
        last_point(F.filter(points, lambda point: point != last_point(points))).alias(
            "last_but_one"
        ),
    )
    ordered_window = Window.partitionBy(line_id_col).orderBy("part")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def get_neighbour_with_wraparound(neighbour: Column, wraparound: Column) -> Column:
        return coalesce(
            neighbour.over(ordered_window),
            when(col("closed"), wraparound.over(full_window)),
        )

    context_df = metadata_df.select(
        line_id_col,
        "part",
        count("*").over(full_window).alias("n_parts"),
        (F.sum("length").over(ordered_window) - col("length")).alias("length_before"),
        get_neighbour_with_wraparound(lag("last_but_one"), last("last_but_one")).alias(
            "point_before"
        ),
        get_neighbour_with_wraparound(lead("second"), F.first("second")).alias(
            "point_after"
        ),
    )
    context_df = stage_table(
        context_df.filter("n_parts > 1").drop("n_parts"), "part_context"
    )
    return lines_df.join(context_df, [line_id_col, "part"], "left").fillna(
        0.0, ["length_before"]
    )


def _assign_joint_ids(pieces_df: DataFrame, same: Sequence[str]) -> DataFrame:
    """Return each linked piece's `head` and `tail` joint ids, with `NO_JOINT` for an unconnected endpoint."""
    return (
        pieces_df.selectExpr(*same, "_id", "posexplode(_ends) AS (_side, _junction)")
        .withColumn("_end", expr("2 * _id + _side"))
        .groupBy(*same, "_junction")
        .agg(
            count("*").alias("n_ends"),
            F.min("_end").alias("joint"),
            F.max("_end").alias("other"),
        )
        .filter("n_ends = 2")
        .selectExpr("joint", "explode(array(joint, other)) AS end")
        .groupBy(expr("end div 2 AS id"))
        .agg(
            expr(f"max(if(end & 1 = 0, joint, {NO_JOINT})) AS head"),
            expr(f"max(if(end & 1 = 1, joint, {NO_JOINT})) AS tail"),
        )
    )


class Ordering(NamedTuple):
    """Per-piece arrays: the chain's lowest piece index, offset in the chain, direction and closed-chain flag."""

    leader: np.ndarray
    offset: np.ndarray
    reversed: np.ndarray
    closed: np.ndarray


def order_pieces(head: np.ndarray, tail: np.ndarray, size: np.ndarray) -> Ordering:
    """Order one partition's pieces by pointer doubling. Joint ids other than `NO_JOINT` occur at most twice."""
    # Endpoint 2i is the head of piece i and endpoint 2i + 1 is its tail.
    joint_ids = np.column_stack([head, tail]).ravel()
    joint_order = np.argsort(joint_ids)
    first, second = joint_order[:-1], joint_order[1:]
    is_match = (joint_ids[first] == joint_ids[second]) & (joint_ids[first] != NO_JOINT)
    paired_end = np.full(len(joint_ids), NO_JOINT)
    paired_end[first[is_match]], paired_end[second[is_match]] = (
        second[is_match],
        first[is_match],
    )

    # A traversal enters each piece at one endpoint and exits at the other. Find its minimum entry endpoint.
    min_entry = np.arange(len(joint_ids))
    next_entry = paired_end[min_entry ^ 1]
    jump = np.where(next_entry == NO_JOINT, min_entry, next_entry)
    for _ in range(len(size).bit_length()):
        min_entry = np.minimum(min_entry, min_entry[jump])
        jump = jump[jump]
    forward_min = min_entry[0::2]
    backward_min = min_entry[1::2]
    leader = np.minimum(forward_min, backward_min) // 2
    is_reversed = np.where(
        forward_min // 2 == leader, forward_min % 2 == 1, backward_min % 2 == 0
    )
    is_closed = next_entry[jump[0::2]] != NO_JOINT

    indices = np.arange(len(size))
    previous = np.where(
        is_closed & (leader == indices),
        NO_JOINT,
        paired_end[2 * indices + is_reversed] // 2,
    )
    offset = np.where(previous == NO_JOINT, 0, size[previous])
    while len(pending := np.flatnonzero(previous != NO_JOINT)):
        offset[pending] += offset[previous[pending]]
        previous[pending] = previous[previous[pending]]
    return Ordering(leader, offset, is_reversed, is_closed)


def _build_fragments(share: Arrays) -> Arrays:
    """Return each piece's position in its fragment, plus the fragment metadata needed by the next pass."""
    rank_order = np.lexsort((share["id"], share["rank"]))
    pieces = {name: values[rank_order] for name, values in share.items()}
    head = pieces["head"]
    tail = pieces["tail"]
    size = pieces["size"]
    leader, offset, is_reversed, is_closed = order_pieces(head, tail, size)

    chain_size = np.zeros_like(size)
    np.add.at(chain_size, leader, size)
    is_first = ~is_closed & (offset == 0)
    is_last = ~is_closed & (offset + size == chain_size[leader])
    chain_head = np.full_like(head, NO_JOINT)
    chain_tail = np.full_like(tail, NO_JOINT)
    chain_head[leader[is_first]] = np.where(is_reversed, tail, head)[is_first]
    chain_tail[leader[is_last]] = np.where(is_reversed, head, tail)[is_last]
    return {
        "id": pieces["id"],
        "chain": pieces["id"][leader],
        "offset": offset,
        "reversed": is_reversed,
        "closed": is_closed,
        "chain_rank": pieces["rank"][leader],
        "chain_size": chain_size[leader],
        "chain_anchor": (offset + pieces["anchor"])[leader],
        "chain_head": chain_head[leader],
        "chain_tail": chain_tail[leader],
        "size": size,
        "place": pieces["place"],
    }


def _link_pieces(
    pieces_df: DataFrame, depth: int, max_tasks_by_place: float
) -> DataFrame:
    """Return `_POSITION_COLUMNS` for every piece. `anchor` is the offset of the lowest-rank original piece."""
    pieces_df = stage_table(pieces_df, "links")
    num_tasks = compute_task_count(pieces_df)
    use_spatial_key = num_tasks <= max_tasks_by_place
    # Once spatial partitioning stops halving the piece count, partition each piece by one of its joints,
    # chosen at random. About a third of all joints then have both pieces in the same partition.
    random_joint = least(
        *(when(col(e) != NO_JOINT, xxhash64(e, lit(depth))) for e in ("head", "tail"))
    )
    sort_keys = ["place", "id"] if use_spatial_key else [random_joint]
    local_df = map_partitions(
        partition_by_range(pieces_df, num_tasks, *sort_keys),
        _build_fragments,
        _FRAGMENT_SCHEMA,
    )
    if num_tasks == 1:
        return local_df.select(*_POSITION_COLUMNS)

    local_df = stage_table(local_df, "fragments")
    is_partial = (col("chain_head") != NO_JOINT) | (col("chain_tail") != NO_JOINT)
    fragments_df = local_df.filter(is_partial & expr("id = chain")).select(
        "id",
        *(
            col(f"chain_{name}").alias(name)
            for name in ("rank", "size", "anchor", "head", "tail")
        ),
        "place",
    )
    chains_df = stage_table(
        _link_pieces(fragments_df, depth + 1, num_tasks / 2 if use_spatial_key else 0),
        "chains",
    )
    linked_df = (
        local_df.filter(is_partial)
        .selectExpr(
            "chain AS id", "struct(id, offset, reversed, size, chain_size) AS piece"
        )
        .join(chains_df, "id")
        .withColumns(
            {
                "id": col("piece.id"),
                "offset": expr(
                    "offset + if(reversed, piece.chain_size - piece.offset - piece.size, piece.offset)"
                ),
                "reversed": expr("reversed != piece.reversed"),
            }
        )
    )
    return (
        local_df.filter(~is_partial)
        .select(*_POSITION_COLUMNS)
        .unionByName(linked_df.select(*_POSITION_COLUMNS))
    )
