"""Reports on trail tagging and on the extracted trails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
)

from trailspark.functions.markings import (
    KCT_COLUMNS,
    MARKING_COLUMNS,
    TRACK_TAGS,
    deciding_convention,
    max_markings,
    has_trail_tag,
    is_network_route,
    is_track,
    marking,
    per_colour,
    present_markings,
)
from trailspark.operators.trails.extraction import normalize_markings
from trailspark.operators.trails.routes import measure_distinct_geometries


def aggregate_way_markings(tracks: DataFrame) -> DataFrame:
    """Aggregate to one row per `osm_id`, taking the maximum marking value for each colour."""
    return tracks.groupBy("osm_id").agg(*max_markings())


def count_convention_usage(lines: DataFrame) -> DataFrame:
    """Count ways and routes by colour, tagging convention and marking kind."""
    markings = lines.select(
        "osm_id", inline(per_colour(convention=deciding_convention, kind=marking))
    )
    return (
        markings.filter(isnotnull("kind"))
        .distinct()
        .groupBy("colour", "convention", "kind")
        .agg(
            expr("count_if(osm_id > 0) AS n_ways"),
            expr("count_if(osm_id < 0) AS n_routes"),
        )
    )


def find_unrecognized_markings(lines: DataFrame) -> DataFrame:
    """Find lines that have a marking tag but are not classified as trails, with the likely `reason` and tag value."""
    is_marked = coalesce(
        *(name for name in MARKING_COLUMNS if name not in KCT_COLUMNS)
    ).isNotNull()
    marked_lines = lines.filter(is_marked).withColumn(
        "considered", has_trail_tag() | is_network_route()
    )
    reason = expr("""CASE
        WHEN marked_trail_black IS NOT NULL THEN 'black_only'
        WHEN osmc_symbol IS NOT NULL THEN 'unknown_symbol'
        WHEN route IS NULL THEN 'no_route'
        WHEN marked_trail = 'red' AND route = 'bicycle' THEN 'red_bicycle'
        ELSE 'unknown_colour'
    END""")
    return (
        normalize_markings(marked_lines)
        .filter(~coalesce(col("considered") & is_track(), lit(False)))
        .groupBy("osm_id", reason.alias("reason"))
        .agg(
            F.min(
                coalesce("marked_trail_black", "osmc_symbol", "marked_trail", "colour")
            ).alias("tag_value")
        )
    )


def compare_track_variants(
    full_tracks: DataFrame, simple_tracks: DataFrame
) -> DataFrame:
    """Return the ways and colours whose markings differ between the full and simple trail tables."""
    joined = aggregate_way_markings(full_tracks).join(
        aggregate_way_markings(simple_tracks).select(
            "osm_id", struct(*KCT_COLUMNS).alias("simple")
        ),
        "osm_id",
        "left",
    )
    marking_pairs = per_colour(
        full_value=lambda colour: col(f"kct_{colour}"),
        simple_value=lambda colour: col(f"simple.kct_{colour}"),
    )
    return joined.select(
        "osm_id", inline(marking_pairs), isnotnull("simple").alias("in_simple")
    ).filter("full_value IS DISTINCT FROM simple_value")


def sum_length_by_colour(tracks: DataFrame) -> DataFrame:
    """Compute way counts and total kilometres in the full trail table by colour, kind and status."""
    status = "CASE WHEN abandoned = 'yes' THEN 'abandoned' WHEN complete = 'no' THEN 'incomplete' ELSE 'open' END"
    return (
        measure_distinct_geometries(tracks, *TRACK_TAGS)
        .select(
            "osm_id",
            "length_m",
            expr(status).alias("status"),
            inline(present_markings()),
        )
        .groupBy("colour", "kind", "status")
        .agg(
            count_distinct("osm_id").alias("n_ways"),
            (F.sum("length_m") / 1000).alias("length_km"),
        )
    )
