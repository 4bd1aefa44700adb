"""Data profiling and quality checks to run on an extract before importing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    lag,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from trailspark.functions.tags import HIKING_STYLE, TagStyle, is_style_tag
from trailspark.operators.joins import join_lookup
from trailspark.operators.osm.extract import Extract
from trailspark.staging import stage_table

# 2**12 buckets per HyperLogLog sketch give a standard error of 1.6 percent; small counts are exact.
_SKETCH_BITS = 12


def dangling_references(extract: Extract) -> DataFrame:
    """Count references to elements missing from the extract, per parent way or relation and child type."""
    way_refs = (
        extract.ways.select("id", "refs")
        .distinct()
        .selectExpr(
            "'way' AS parent_type",
            "id AS parent_id",
            "'node' AS child_type",
            "posexplode(refs) AS (pos, ref)",
        )
    )
    relation_refs = (
        extract.relations.select("id", "members")
        .distinct()
        .selectExpr("id", "posexplode(members) AS (pos, member)")
        .selectExpr(
            "'relation' AS parent_type",
            "id AS parent_id",
            "member.type AS child_type",
            "pos",
            "member.ref",
        )
    )
    existing_elements = (
        extract.stacked()
        .selectExpr("element_type AS child_type", "id AS ref", "true AS found")
        .distinct()
    )
    return (
        join_lookup(
            way_refs.unionByName(relation_refs),
            existing_elements,
            ["ref", "child_type"],
            "left",
        )
        .groupBy("parent_type", "parent_id", "child_type")
        .agg(
            count("*").alias("n_refs"),
            expr("count_if(found IS NULL) AS n_missing"),
            expr("min_by(ref, if(found, NULL, pos)) AS first_missing"),
        )
        .filter("n_missing > 0")
    )


def _tag_rows(extract: Extract, *columns: str) -> DataFrame:
    return extract.stacked().selectExpr(
        *columns, "explode(tags) AS (tag_key, tag_value)"
    )


def key_coverage(extract: Extract, style: TagStyle = HIKING_STYLE) -> DataFrame:
    """Return the usage count, count kept by the style and most frequent value per element type and tag key."""
    most_frequent = F.min(struct((-col("uses")).alias("rarity"), "tag_value"))
    return (
        _tag_rows(extract, "element_type", "id")
        .groupBy("element_type", "tag_key", "tag_value")
        .agg(count_distinct("id").alias("uses"))
        .groupBy("element_type", "tag_key")
        .agg(
            F.sum("uses").alias("n_elements"),
            F.sum(when(is_style_tag(style), col("uses")).otherwise(0)).alias("n_kept"),
            count("*").alias("n_values"),
            most_frequent["tag_value"].alias("top_value"),
            F.max("uses").alias("top_count"),
        )
    )


def estimated_tag_counts(extract: Extract) -> DataFrame:
    """Estimate the number of distinct values and users per tag key. Only HyperLogLog sketches are shuffled."""
    # Values are hashed first because the sketch would skip an empty string.
    sketch_inputs = {"n_values": xxhash64("tag_value"), "n_mappers": col("uid")}
    return (
        _tag_rows(extract, "uid")
        .groupBy("tag_key")
        .agg(
            *(
                hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_BITS)).alias(name)
                for name, column in sketch_inputs.items()
            )
        )
    )


def edit_sessions(nodes: DataFrame, max_gap_seconds: int = 3600) -> DataFrame:
    """Sessionize each user's node edits, starting a new session after a gap longer than `max_gap_seconds`.

    Edits in the same time bucket of that length always belong to one session, so they are pre-aggregated by
    bucket. The per-user window then processes one row per bucket, however large a bulk import was.
    """
    max_gap_micros = max_gap_seconds * 1_000_000
    bound_aggs = {
        "started_at": F.min,
        "ended_at": F.max,
        "lon_min": F.min,
        "lat_min": F.min,
        "lon_max": F.max,
        "lat_max": F.max,
    }
    source_columns = ("edited_at", "edited_at", "lon", "lat", "lon", "lat")
    uploads = stage_table(
        nodes.filter("uid IS NOT NULL")
        .selectExpr(
            "id",
            "uid",
            "changeset",
            "edited_at",
            "lon",
            "lat",
            "size(tags) > 0 AS tagged",
        )
        .distinct()
        .groupBy(
            "uid",
            floor(unix_micros("edited_at") / max_gap_micros).alias("slot"),
            "changeset",
        )
        .agg(
            count("*").alias("n_nodes"),
            count_if("tagged").alias("n_tagged"),
            *(
                agg_func(source).alias(name)
                for (name, agg_func), source in zip(bound_aggs.items(), source_columns)
            ),
        ),
        "uploads",
    )
    user_window = Window.partitionBy("uid").orderBy("slot")
    is_same_session = (
        unix_micros("started_at") - unix_micros(lag("ended_at").over(user_window))
        <= max_gap_micros
    )
    sessions = (
        uploads.groupBy("uid", "slot")
        .agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
        )
        .withColumn("opens", when(is_same_session, 0).otherwise(1))
        .select("uid", "slot", F.sum("opens").over(user_window).alias("session"))
    )
    started_at, ended_at, *bounds = (
        agg_func(name).alias(name) for name, agg_func in bound_aggs.items()
    )
    return (
        uploads.join(sessions, ["uid", "slot"])
        .groupBy("uid", "session")
        .agg(
            started_at,
            ended_at,
            F.sum("n_nodes").alias("n_nodes"),
            F.sum("n_tagged").alias("n_tagged"),
            count_distinct("changeset").alias("n_changesets"),
            *bounds,
        )
        .drop("session")
    )
