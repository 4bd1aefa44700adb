"""DataFrame utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from trailspark.staging import stage_table


def rank_rows(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based `rank` within its group, and the `group_size`. Null keys form their own group.

    A window function would sort each group in a single task. Instead, range partitioning spreads large groups across
    tasks, and each task numbers its own rows. The window runs only on the counts, one row per partition and group.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    partition_group = struct(spark_partition_id().alias("_task"), *group_cols)
    staged_df = stage_table(
        sorted_df.withColumns(
            {"_share": partition_group, "_number": monotonically_increasing_id()}
        ),
        "ranks",
    )

    window = Window.partitionBy(*(col("_share")[name] for name in group_cols))
    running_count = F.sum("_size").over(window.orderBy("_share._task"))
    offsets_df = (
        staged_df.groupBy("_share")
        .agg(count("*").alias("_size"), F.max("_number").alias("_last"))
        .select(
            "_share",
            (running_count - 1 - col("_last")).alias("_shift"),
            F.sum("_size").over(window).alias("group_size"),
        )
    )
    return staged_df.join(offsets_df, "_share", "left").select(
        *df.columns, expr("_number + _shift AS rank"), "group_size"
    )


def take_sample(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return a random sample of approximately `size` rows from the whole table."""
    return df.sample(min(1.0, size / max(1, df.count())), seed)


def deduplicate_documents(df: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate on `doc_id` and `key_cols`. If `doc_id` is already unique, the other columns are not shuffled."""
    if df.groupBy("doc_id").agg(count("*").alias("n")).filter("n > 1").isEmpty():
        return df
    return df.dropDuplicates(["doc_id", *key_cols])
