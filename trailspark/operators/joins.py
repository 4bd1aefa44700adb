"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, expr, lit, pmod, xxhash64

from trailspark.functions.expressions import with_columns_evaluated_once
from trailspark.parallel import repartition_for_fanout

# Target rows per block on each side. A key is skewed if it produces more than BLOCK_ROWS**2 row pairs.
BLOCK_ROWS = 1000


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `lookup` table aggregated by `keys`, allowing Spark to split hot keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle,
    which an aggregate on the join key does not. Recomputing the keys hides its partitioning from the optimizer.
    This costs one extra shuffle of `lookup`, unless it is small enough to broadcast.

    `df` is never broadcast, because Spark underestimates the size of geometry and exploded arrays. To
    enforce this, an inner join runs as a left join followed by a filter.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rekeyed_lookup = with_columns_evaluated_once(
        lookup, **{key: col(key) for key in keys}
    )
    if how != "inner":
        return df.join(rekeyed_lookup, keys, how)
    joined = df.join(rekeyed_lookup.withColumn("_found", lit(True)), keys, "left")
    return (
        with_columns_evaluated_once(joined, _found=col("_found"))
        .filter("_found")
        .drop("_found")
    )


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to avoid broadcasting a DataFrame that is far larger than Spark estimates.

    Spark estimates exploded arrays and grids from the size of their compressed source files, so it can
    mistake millions of rows for a few megabytes and broadcast them through the driver.
    """
    return df.hint("merge")


def count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the rows per join key on each side, as `n_left` and `n_right`."""
    combined = left.selectExpr(*keys, "true AS is_left").unionByName(
        right.selectExpr(*keys, "false AS is_left")
    )
    return combined.groupBy(*keys).agg(
        expr("count_if(is_left) AS n_left"), expr("count_if(NOT is_left) AS n_right")
    )


def find_skewed_keys(counts: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Filter the output of `count_rows_per_key` to keys with too many rows or row pairs for one task."""
    return counts.filter(
        expr("greatest(double(n_left) * n_right, n_left, n_right)") > block_rows**2
    )


def blocked_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    skewed_keys: DataFrame,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Run a many-to-many inner join, salting `skewed_keys` to distribute their row pairs across tasks.

    A skewed key can be too small in bytes for AQE to detect. Its rows on each side are hashed into
    blocks, and every pair of blocks becomes a separate join key.
    """
    block_counts = skewed_keys.select(
        *keys,
        *(
            ceil(col(f"n_{side}") / block_rows).alias(f"_{side}_blocks")
            for side in ("left", "right")
        ),
    )
    salt_cols = ["_left_block", "_right_block"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = (
            df.join(block_counts, list(keys), "left")
            .fillna(1, ["_left_blocks", "_right_blocks"])
            .filter(f"_{other_side}_blocks > 0")
            .withColumn(
                f"_{side}_block", pmod(xxhash64(*df.columns), f"_{side}_blocks")
            )
            .withColumn(
                f"_{other_side}_block",
                expr(f"explode(sequence(0L, _{other_side}_blocks - 1))"),
            )
            .drop("_left_blocks", "_right_blocks")
        )
        return repartition_for_fanout(salted, *keys, *salt_cols)

    pairs = add_salt(left, "left", "right").join(
        prevent_broadcast(add_salt(right, "right", "left")), [*keys, *salt_cols]
    )
    return pairs.drop(*salt_cols)
