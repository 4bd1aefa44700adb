"""Split XML extracts that are too large for one task, such as country extracts, into small documents.

Spark's text source divides uncompressed and bzip2 files into blocks. Each task splits its block at apparent element
starts, leaving a partial head and tail that are merged across block boundaries. A split point may fall inside a
comment or another element, which a task cannot detect locally. Each piece therefore reports its parser state
transitions, the few non-identity transitions are replayed in order, and pieces around an invalid split are merged.
Each piece then gets its file's prolog, including the encoding and entities, so it parses as in the original file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    col,
    explode,
    expr,
    inline,
    length,
    lit,
    min_by,
    sequence,
    struct,
    substr,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trailspark.functions.expressions import with_columns_evaluated_once
from trailspark.sources.xml_parsing import (
    ELEMENT_START,
    IDENTITY_TRANSITIONS,
    Document,
    compute_state_transitions,
    find_root,
)
from trailspark.staging import stage_table

TAG_START = "<"

# Parquet is read in batches of thousands of rows, so pieces must be small.
PIECE_BYTES = 8 << 10

_PIECES_PER_BATCH = 500
_ZONE_BYTES = 1 << 20
_BLOCK_FIELDS = {"file_id": pa.int64(), "file_name": pa.string(), "block": pa.int64()}
_PIECE_SCHEMA = pa.schema(
    {**_BLOCK_FIELDS, "place": pa.string(), "offset": pa.int64(), "text": pa.binary()}
)
_ROOT_TYPE = pa.struct({"opening": pa.binary(), "closing": pa.binary()})
_ORDERED_CONCAT_EXPR = "listagg(text) WITHIN GROUP (ORDER BY offset) AS text"


def split_files(tags: DataFrame, files_df: DataFrame) -> DataFrame:
    """Build documents for `read_osm` from a text scan that uses `TAG_START` as its line separator.

    `files_df` lists the `file_id` and `file_name` of each scanned file. A file with invalid parts yields only the
    first of them, and one that fails to decompress yields one row with `damage` set, so both are rejected in full.
    """
    raw_pieces_df, corrupt_paths = _read_pieces(tags)
    pieces = _merge_boundary_pieces(raw_pieces_df)
    roots_df = _find_roots(pieces)
    parts_df = _build_xml_documents(
        _repair_invalid_splits(_strip_prolog(pieces, roots_df)), roots_df
    )

    @arrow_udf("boolean")
    def is_invalid(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                Document(0, "", text.as_py(), None, 0).error() is not None
                for text in texts
            ],
            pa.bool_(),
        )

    invalid_parts = parts_df.where(is_invalid("xml_text")).groupBy("file_name")
    invalid_parts = stage_table(
        invalid_parts.agg(min_by(struct("*"), "shift").alias("part")).select("part.*"),
        "xml_damage",
    )
    corrupt_archives_df = files_df.where(col("file_name").isin(corrupt_paths)).select(
        "file_id", "file_name", lit("its compression is damaged").alias("damage")
    )
    valid_df = parts_df.join(invalid_parts, "file_name", "left_anti")
    return valid_df.unionByName(invalid_parts).unionByName(
        corrupt_archives_df, allowMissingColumns=True
    )


def _read_pieces(tags: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the staged pieces of all blocks and the paths of files skipped due to decompression errors."""
    corrupt_paths: list[str] = []
    while True:
        blocks_df = tags.where(
            ~col("_metadata.file_path").isin(corrupt_paths)
        ).selectExpr(
            "unix_micros(_metadata.file_modification_time) AS file_id",
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "binary(value) AS tag",
        )
        try:
            return (
                stage_table(
                    blocks_df.mapInArrow(
                        _split_blocks, from_arrow_schema(_PIECE_SCHEMA)
                    ),
                    "xml_pieces",
                ),
                corrupt_paths,
            )
        except Py4JJavaError as error:
            path = _find_corrupt_archive(error)
            if path is None or path in corrupt_paths:
                raise
            corrupt_paths.append(path)


def _find_corrupt_archive(error: Py4JJavaError) -> str | None:
    """Return the path of the failed file if the error came from a decompressor rather than the storage layer."""
    cause, path = error.java_exception, None
    while cause.getCause() is not None:
        if cause.getClass().getSimpleName() == "SparkException":
            path = cause.getMessageParameters().get("path") or path
        cause = cause.getCause()
    origin_class = cause.getStackTrace()[0].getClassName()
    is_decompression_error = origin_class.startswith(
        ("org.apache.hadoop.io.compress.", "java.util.zip.")
    )
    return path.replace(":///", ":/", 1) if path and is_decompression_error else None


def _merge_boundary_pieces(pieces: DataFrame) -> DataFrame:
    """Merge each tail with the heads that follow it, keep the inner pieces, and make `offset` file-relative."""
    # The windows process only two small rows per block.
    boundary_df = stage_table(pieces.where("place != 'inner'"), "xml_ends")
    file_window = Window.partitionBy("file_name")
    block_starts_df = stage_table(
        boundary_df.groupBy(*_BLOCK_FIELDS)
        .agg(expr("max(offset + length(text)) AS size"))
        .select(
            *_BLOCK_FIELDS,
            (F.sum("size").over(file_window.orderBy("block")) - col("size")).alias(
                "start"
            ),
        ),
        "xml_blocks",
    )

    def add_file_offsets(df: DataFrame) -> DataFrame:
        offset_columns = {"in_block": col("offset"), "offset": expr("start + offset")}
        return df.join(block_starts_df, list(_BLOCK_FIELDS), "left").withColumns(
            offset_columns
        )

    tail_count = expr("count_if(place = 'tail')")
    merged_df = (
        add_file_offsets(boundary_df)
        .withColumns(
            {
                "seam": tail_count.over(file_window.orderBy("block", "place")),
                "last_seam": tail_count.over(file_window),
            }
        )
        .groupBy("file_id", "file_name", "seam", expr("seam = last_seam AS is_last"))
        .agg(
            F.min("offset").alias("offset"),
            F.min("in_block").alias("in_block"),
            expr(_ORDERED_CONCAT_EXPR),
        )
    )
    merged_df = stage_table(merged_df.drop("seam"), "xml_seams")
    inner_df = add_file_offsets(pieces.where("place = 'inner'")).withColumn(
        "is_last", lit(False)
    )
    return inner_df.select(*merged_df.columns).unionByName(merged_df)


def _find_roots(pieces: DataFrame) -> DataFrame:
    """Return each file's `opening`, through the root start tag, and the matching `closing` tag; see `find_root`."""

    @arrow_udf(from_arrow_schema(pa.schema(_ROOT_TYPE)))
    def extract_root(prefixes: pa.Array, is_whole: pa.Array) -> pa.Array:
        return pa.array(
            list(map(find_root, prefixes.to_pylist(), is_whole.to_pylist())), _ROOT_TYPE
        )

    prefix_bytes = PIECE_BYTES
    while True:
        prefixes = pieces.where(
            f"offset < {prefix_bytes} AND in_block < {prefix_bytes}"
        ).groupBy("file_name")
        prefixes = prefixes.agg(
            expr(_ORDERED_CONCAT_EXPR), bool_or("is_last").alias("is_whole")
        )
        roots_df = stage_table(
            prefixes.select(
                "file_name", inline(array(extract_root("text", "is_whole")))
            ),
            "xml_roots",
        )
        if roots_df.where("opening IS NULL").isEmpty():
            return roots_df
        prefix_bytes *= 16


def _strip_prolog(pieces: DataFrame, roots_df: DataFrame) -> DataFrame:
    skip_bytes = expr("int(greatest(0, length(opening) - offset))")
    return (
        pieces.join(roots_df, "file_name", "left")
        .where(col("is_last") | (skip_bytes < length("text")))
        .withColumns(
            {
                "text": substr("text", skip_bytes + 1),
                "offset": col("offset") + skip_bytes,
            }
        )
        .select("file_id", "file_name", "is_last", "offset", "text")
    )


def _repair_invalid_splits(pieces: DataFrame) -> DataFrame:
    @arrow_udf("array<array<int>>")
    def get_non_identity_transitions(texts: pa.Array) -> pa.Array:
        transitions = (compute_state_transitions(text.as_py()) for text in texts)
        return pa.array(
            [None if t == IDENTITY_TRANSITIONS else t for t in transitions],
            pa.list_(pa.list_(pa.int32())),
        )

    def to_bucket(offset_col: str) -> Column:
        return expr(f"{offset_col} div {_ZONE_BYTES}")

    transitions_df = (
        with_columns_evaluated_once(
            pieces, effects=get_non_identity_transitions("text")
        )
        .where("effects IS NOT NULL")
        .drop("text")
    )
    ranges_df = transitions_df.groupBy("file_name").applyInArrow(
        _find_invalid_split_ranges, "file_name string, first long, last long"
    )
    buckets_df = ranges_df.withColumn(
        "zone", explode(sequence(to_bucket("first"), to_bucket("last")))
    )
    buckets_df = stage_table(
        buckets_df.withColumnRenamed("file_name", "of_file"), "xml_stretches"
    )
    in_range = expr("file_name = of_file AND offset BETWEEN first AND last") & (
        to_bucket("offset") == col("zone")
    )
    merged_df = (
        pieces.join(buckets_df, in_range)
        .groupBy("file_id", "file_name", "first")
        .agg(bool_or("is_last").alias("is_last"), expr(_ORDERED_CONCAT_EXPR))
        .withColumnRenamed("first", "offset")
    )
    return (
        pieces
        if buckets_df.isEmpty()
        else pieces.join(buckets_df, in_range, "left_anti").unionByName(merged_df)
    )


def _find_invalid_split_ranges(pieces: pa.Table) -> pa.Table:
    """Return the offset ranges of a file's consecutive pieces whose split points are not directly under the root.

    An unterminated range is omitted. Its first piece is not well-formed, so the file is rejected anyway.
    """
    range_starts = []
    range_ends = []
    range_start = None
    state = 0
    depth = 0
    sorted_batches = pieces.sort_by("offset").to_batches(_PIECES_PER_BATCH)
    for piece in (piece for batch in sorted_batches for piece in batch.to_pylist()):
        state, depth_delta = piece["effects"][state]
        range_start = piece["offset"] if range_start is None else range_start
        depth = depth + depth_delta
        if state == 0 and (depth <= 0 if piece["is_last"] else depth == 0):
            if range_start < piece["offset"]:
                range_starts.append(range_start)
                range_ends.append(piece["offset"])
            range_start = None
    offsets = {
        "first": pa.array(range_starts, pa.int64()),
        "last": pa.array(range_ends, pa.int64()),
    }
    return pa.table(
        {"file_name": pa.repeat(pieces["file_name"][0], len(range_starts)), **offsets}
    )


def _build_xml_documents(pieces: DataFrame, roots_df: DataFrame) -> DataFrame:
    return pieces.join(roots_df, "file_name", "left").selectExpr(
        "file_id",
        "file_name",
        "concat(opening, text, if(is_last, binary(''), closing)) AS xml_text",
        "offset - length(opening) AS shift",
    )


def _iter_block_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, bytes]]:
    """Concatenate the tags back into XML text, yielding one chunk per batch and block."""
    separator = TAG_START.encode()
    for batch in batches:
        run_ends = {
            end
            for name in _BLOCK_FIELDS
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, end in pairwise([0, *sorted(run_ends)]):
            block = {name: batch[name][start].as_py() for name in _BLOCK_FIELDS}
            yield block, separator + separator.join(batch["tag"][start:end].to_pylist())


def _split_block(block: dict, chunks: Iterable[bytes]) -> Iterator[dict]:
    """Split a block into a 'head' before the first element, 'inner' pieces of whole elements, and a final 'tail'."""
    piece_type, offset, buffer = "head", 0, b""
    for index, chunk in enumerate(chunks):
        # The first line of a file has no leading separator.
        buffer += chunk[1:] if block["block"] == index == 0 else chunk
        start = 0
        while match := ELEMENT_START.search(
            buffer, 0 if piece_type == "head" else start + PIECE_BYTES
        ):
            yield {
                **block,
                "place": piece_type,
                "offset": offset + start,
                "text": buffer[start : match.start()],
            }
            piece_type, start = "inner", match.start()
        offset, buffer = offset + start, buffer[start:]
    yield {
        **block,
        "place": "head" if piece_type == "head" else "tail",
        "offset": offset,
        "text": buffer,
    }


def _split_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, chunks in groupby(_iter_block_chunks(batches), itemgetter(0)):
        pieces = _split_block(block, (text for _, text in chunks))
        while batch_rows := list(islice(pieces, _PIECES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, _PIECE_SCHEMA)
