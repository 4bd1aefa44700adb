"""Read OpenStreetMap XML extracts into DataFrames.

Spark's XML source continues past malformed input and does not validate the document root, so it would
accept a truncated download. Instead, each task runs a strict streaming parser over its files and emits
the attributes as strings; Spark then casts, validates and deduplicates the records.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    ifnull,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trailspark.functions.tags import parse_integer
from trailspark.functions.wkt import DECIMAL_NUMBER
from trailspark.parallel import repartition_for_fanout, spread
from trailspark.schemas import ELEMENT_TABLES, TEXT
from trailspark.sources.xml_parsing import (
    ELEMENT_SCHEMA,
    list_elements,
    split_documents,
)
from trailspark.sources.xml_splitting import TAG_START, split_files

# Larger documents are split into parts of about this size and parsed in parallel.
PART_BYTES = 4 << 20

# Files above this size are also read in parallel, rather than by a single task.
WHOLE_FILE_BYTES = 128 << 20


def read_xml_folder(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the `.osm` and `.xml` files under `path`, including `.gz` and `.bz2`, as input for `read_osm`.

    A file's modification time serves as its `file_id`, so version ties resolve to the later download.
    """
    read_options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": "*.{osm,xml}{,.gz,.bz2}",
    }
    files_df = spark.read.format("binaryFile").load(path, **read_options)
    files_df = files_df.selectExpr(
        "unix_micros(modificationTime) AS file_id",
        "path AS file_name",
        "content AS xml_text",
        "0L AS shift",
        "length AS file_size",
    )
    small_df, large_df = (
        files_df.where(f"file_size {op} {whole_file_bytes}") for op in ("<=", ">")
    )
    if large_df.isEmpty():
        return small_df
    tags = spark.read.text(path, lineSep=TAG_START, **read_options).where(
        col("_metadata.file_size") > whole_file_bytes
    )
    return small_df.unionByName(split_files(tags, large_df), allowMissingColumns=True)


def _to_documents(files_df: DataFrame) -> DataFrame:
    # String input is already decoded, so override its declared encoding.
    encoding = (
        "'utf-8'" if files_df.schema["xml_text"].dataType == TEXT else "string(NULL)"
    )
    shift = "shift" if "shift" in files_df.columns else "0L AS shift"
    damage = "damage" if "damage" in files_df.columns else "string(NULL) AS damage"
    content = "binary(xml_text) AS content"
    return files_df.selectExpr(
        "file_id", "file_name", content, f"{encoding} AS encoding", shift, damage
    )


def _parse_raw_elements(files_df: DataFrame, part_bytes: int) -> DataFrame:
    def split_into_parts(df: DataFrame) -> DataFrame:
        documents_df = _to_documents(df)
        return documents_df.mapInArrow(
            partial(split_documents, size=part_bytes), documents_df.schema
        )

    # Each document is scanned once. When `file_size` is available, small files also avoid the shuffle.
    if "file_size" in files_df.columns:
        is_large = ifnull(col("file_size") > part_bytes, lit(False))
        balanced_df = spread(_to_documents(files_df.where(~is_large))).unionByName(
            split_into_parts(files_df.where(is_large)).hint("rebalance")
        )
    else:
        balanced_df = repartition_for_fanout(
            split_into_parts(files_df), "file_id", "file_name", "shift"
        )
    return balanced_df.mapInArrow(list_elements, from_arrow_schema(ELEMENT_SCHEMA))


def _parse_degrees(text: Column, max_degrees: int) -> Column:
    value = when(text.rlike(rf"\A *{DECIMAL_NUMBER} *\z"), text.try_cast("double"))
    return when((col("element_type") == "node") & (F.abs(value) <= max_degrees), value)


def _parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    datetime_pattern = (
        r"\A *[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    )
    return (
        when(text.rlike(datetime_pattern + r"(Z|[+-][0-9:]+) *\z"), text)
        .when(text.rlike(datetime_pattern + r" *\z"), concat(trim(text), lit("Z")))
        .try_cast("timestamp_ltz")
    )


def read_osm(files_df: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Parse OSM XML into one typed row per element, plus one row per invalid file.

    `files_df` comes from `read_xml_folder`, or has `file_id`, `file_name` and a string or binary `xml_text`.
    `reason` is null for valid elements and describes the error for rejected rows, which keep their `attributes`.
    """

    def parse_member(member: Column) -> Column:
        return struct(
            coalesce(member["type"], lit("")).alias("type"),
            parse_integer(member["ref"], "bigint").alias("ref"),
            coalesce(member["role"], lit("")).alias("role"),
        )

    attributes = col("attributes")
    typed_df = _parse_raw_elements(files_df, part_bytes).withColumns(
        {
            **{
                name: parse_integer(attributes[name], "bigint")
                for name in ("id", "changeset", "uid")
            },
            "version": parse_integer(attributes["version"]),
            "edited_at": _parse_timestamp(attributes["timestamp"]),
            "lon": _parse_degrees(attributes["lon"], 180),
            "lat": _parse_degrees(attributes["lat"], 90),
            "members": F.filter(
                transform("members", parse_member), lambda m: m["ref"].isNotNull()
            ),
        }
    )
    reason = expr("""CASE
        WHEN file_error IS NOT NULL THEN file_error
        WHEN id IS NULL OR id <= 0 THEN 'bad id'
        WHEN element_type = 'node' AND (lon IS NULL OR lat IS NULL) THEN 'bad position'
    END""")
    validated_df = typed_df.withColumns(
        {"reason": reason, "attributes": when(reason.isNotNull(), attributes)}
    )
    return validated_df.drop("file_error")


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the files and elements rejected by `read_osm`, with their location and rejection reason."""
    return parsed_df.where(isnotnull("reason")).select(
        "file_id", "file_name", "byte_offset", "element_type", "attributes", "reason"
    )


def get_latest_elements(parsed_df: DataFrame, element_type: str) -> DataFrame:
    """Return the latest valid record for each element of a type, with its table's columns and `file_id`.

    Duplicates are resolved by highest version, then latest file, then last position in that file.
    """
    columns = [
        name for name in ELEMENT_TABLES[element_type].schema.names if name != "id"
    ]
    recency = struct("version", "file_id", "file_name", "byte_offset")
    return (
        parsed_df.where(isnull("reason") & (col("element_type") == element_type))
        .withColumn("refs", col("members.ref"))
        .groupBy("id")
        .agg(max_by(struct(*columns, "file_id"), recency).alias("newest"))
        .select("id", "newest.*")
    )
