"""Stratified sharding by proportional interleaving, so every shard has the same source distribution.

Uses only native Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from trailspark.llm.columns import temp_column_name
from trailspark.llm.tables import rank_rows
from trailspark.sources.folder import TableFolder
from trailspark.staging import stage_table, temporary_staging


def assign_shards(
    docs: DataFrame, shards: int, stratum: str = "source", seed: int = 0
) -> DataFrame:
    """Add a zero-based `shard` and `slot` (position within the shard) to every row.

    Rows are ranked within their stratum by a seeded hash. Sorting all rows by rank divided by stratum size spreads
    each stratum evenly, so any contiguous range matches the overall distribution. That ordering is split into
    shards whose row counts differ by at most one. Each stratum gets its own random offset, which prevents small
    strata from clustering in the middle shard.

    Only keys are sorted, and each stratum's sort is distributed across tasks. The result depends on the rows and
    the seed, not on input order. Null strata form their own group, null ids and texts are hashed like other values,
    and duplicate rows each get their own slot. If there are fewer rows than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    id_col = temp_column_name()
    hash_col = temp_column_name()
    key_exprs = {
        id_col: monotonically_increasing_id(),
        hash_col: xxhash64(lit(seed), "doc_id", "text"),
    }
    staged_df = stage_table(
        docs.withColumns(key_exprs), "documents", compression="zstd"
    )

    keys_df = staged_df.select(
        col(stratum).alias("stratum"),
        col(hash_col).alias("draw"),
        col(id_col).alias("row"),
    )
    stratum_offset = shiftrightunsigned(xxhash64(lit(seed), "stratum"), 32) / 2.0**32
    ranked_df = rank_rows(keys_df, ["stratum"], ["draw", "row"]).select(
        ((col("rank") + stratum_offset) / col("group_size")).alias("fraction"),
        "draw",
        "row",
    )
    slots_df = (
        rank_rows(ranked_df, [], ["fraction", "draw", "row"])
        .withColumn("shard", expr(f"int(rank * {shards} div group_size)"))
        .withColumn(
            "slot", expr(f"rank - (shard * group_size + {shards - 1}) div {shards}")
        )
    )
    sharded_df = staged_df.drop("shard", "slot").join(
        slots_df.select(col("row").alias(id_col), "shard", "slot"), id_col, "left"
    )
    return sharded_df.drop(id_col, hash_col)


@temporary_staging()
def write_shards(
    docs: DataFrame,
    target: TableFolder,
    name: str,
    shards: int,
    stratum: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Write the output of `assign_shards` partitioned by shard, with files and rows ordered by slot."""
    sorted_df = assign_shards(docs, shards, stratum, seed).orderBy("shard", "slot")
    return target.replace(name, sorted_df, partition_by=["shard"])
