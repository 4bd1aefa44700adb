"""Predefined queries that each run one operator on a full table and summarize its output with counts and digests."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from trailspark.functions.expressions import bind_once
from trailspark.llm import chat, quality
from trailspark.llm.columns import expand_struct, text_bytes, total
from trailspark.llm.decontamination import find_contamination
from trailspark.llm.language_id import identify_languages, train_language_model
from trailspark.llm.near_duplicates import jaccard_join
from trailspark.llm.packing import pack_documents
from trailspark.llm.pii import find_personal_data
from trailspark.llm.pii_labelers import DEFAULT_DETECTORS
from trailspark.llm.repeated_passages import remove_repeated_passages
from trailspark.llm.sharding import assign_shards
from trailspark.llm.token_files import TokenFiles, write_token_files
from trailspark.llm.tokenizing import Encoder, tokenizer_file
from trailspark.sources.folder import TableFolder
from trailspark.staging import make_staging_path

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
PACKING_END_ID = 1
TOKEN_FILE_END_ID = 2

# Independent reference implementation of `benchmark_overlap` in DuckDB SQL.
BENCHMARK_OVERLAP_SQL = Path(__file__).with_name("benchmark_overlap.sql").read_text()

_SMALL_TABLE_ROWS = 100_000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table, repartitioning it across all cores if it is small and has fewer files than cores."""
    docs = TableFolder(spark, folder).read("documents")
    cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(cores)
        if len(docs.inputFiles()) < cores and docs.count() < _SMALL_TABLE_ROWS
        else docs
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. The texts and labels of the `held_out` third are excluded from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_documents(spark, folder).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", size("lang_spans").alias("n_spans")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the quality rules on each document. `base_failed` flags text that is too short or repeats phrases."""
    report = [
        quality.n_words,
        quality.word_chars,
        quality.n_symbols,
        quality.n_dup_lines,
        quality.n_repeat_words,
    ]
    base_failed = quality.TOO_SHORT.condition(
        report
    ) | quality.REPEATED_PHRASES.condition(report)
    evaluated_df = quality.judge_quality(read_documents(spark, folder), report=report)
    return evaluated_df.select(
        "doc_id",
        *(m.__name__ for m in report),
        base_failed.alias("base_failed"),
        "kept",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII `spans` in each document, with counts and a digest of the format-validated ones."""
    kinds = lit([detector.kind for detector in DEFAULT_DETECTORS])

    def serialize_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            serialized = concat_ws(":", span["kind"], span["start"], span["end"]).alias(
                "written"
            )
            return struct(
                array_position(kinds, span["kind"]), span["start"], serialized
            )

        return array_join(
            sort_array(transform(spans, to_sortable_entry))["written"], ","
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    validated_spans = F.filter("pii_spans", lambda span: span["certain"])
    return find_personal_data(read_documents(spark, folder)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(serialize_spans(validated_spans), 256).alias("base_sha256"),
        serialize_spans(col("pii_spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap the `benchmark` table, and which items they match."""
    contamination_df = find_contamination(
        read_documents(spark, folder), TableFolder(spark, folder).read("benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by row count, so `grown_shard` is always null."""
    return assign_shards(TableFolder(spark, folder).read("documents"), SHARDS).select(
        "doc_id",
        (length(text_bytes()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, then compute digests of the turns and loss text parsed back from the output."""

    def summarize_turns(parsed: Column) -> Column:
        lines = transform(
            parsed, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
        )
        return struct(
            size(parsed).cast("long").alias("n_turns"),
            sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        )

    chats_df = chat.join_chat_parts(chat.format_chats(turns))
    return expand_struct(
        chats_df, bind_once(chat.parse_turns(col("text")), summarize_turns)
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates 50+ byte passages of an earlier one, with a digest of the rest."""
    return remove_repeated_passages(
        TableFolder(spark, folder).read("documents")
    ).select(
        "doc_id",
        "n_bytes",
        total(transform("removed", lambda span: span["end"] - span["start"])).alias(
            "n_removed"
        ),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents with Jaccard similarity >= 0.8."""
    return jaccard_join(read_documents(spark, folder))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    encoder = Encoder(spark, tokenizer or tokenizer_file(), PACKING_END_ID)
    return piece_report(
        pack_documents(read_documents(spark, folder), encoder), encoder.id_bytes
    ).drop("ids")


def piece_report(packed_df: DataFrame, id_bytes: int) -> DataFrame:
    """Return the packed chunks with a checksum of their token ids."""
    checksum = _ids_crc32(id_bytes)
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def token_file_round_trip(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and summarize the contents."""
    path = output or make_staging_path(spark, "tokens")
    encoder = Encoder(spark, tokenizer or tokenizer_file(), TOKEN_FILE_END_ID)
    write_token_files(TableFolder(spark, folder).read("documents"), path, encoder)
    files = TokenFiles(spark, path)
    return files.read().select(
        "doc_id", "start", "n_tokens", _ids_crc32(files.id_bytes)
    )


def _ids_crc32(id_bytes: int) -> Column:
    """Compute the CRC-32 of the `ids` column as little-endian 32-bit integers, regardless of storage width."""

    @arrow_udf("long")
    def compute_checksums(arrays: pa.Array) -> pa.Array:
        uint32_ids = (
            np.frombuffer(ids.as_buffer(), f"<u{id_bytes}").astype("<u4")
            for ids in arrays
        )
        return pa.array(map(zlib.crc32, uint32_ids), pa.int64())

    return compute_checksums("ids").alias("ids_crc32")
