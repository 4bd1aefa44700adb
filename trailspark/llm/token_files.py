"""On-disk storage for token ids, compressed per document with a shared Zstandard dictionary.

    dictionary.zstd    trained on a sample of token id arrays, so short documents compress well individually
    blocks/            Parquet, sorted by document id. Each row holds the concatenated frames of a few dozen
                       documents, their document ids, their byte and token offsets, and the dictionary hash
    parts/             Parquet: for each partition, the total token count of all preceding partitions
    manifest.json      token id width, end token id and dictionary hash; written last as the completion marker

A single-document lookup uses Parquet statistics to locate the block and decompresses only that document's frame.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    col,
    inline_outer,
    lit,
    raise_error,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from trailspark.functions.expressions import any_of, bind_once
from trailspark.llm.arrays import batch_slices, lengths_to_offsets
from trailspark.llm.columns import text_or_empty
from trailspark.llm.tables import take_sample
from trailspark.llm.tokenizing import Encoder
from trailspark.sources.files import Files

_BLOCK_BYTES = 64 << 10
_ROW_GROUP_BYTES = 16 << 20
_BLOCKS = pa.schema(
    {
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "byte_offsets": pa.list_(pa.int32()),
        "token_offsets": pa.list_(pa.int64()),
        "frames": pa.binary(),
    }
)
_BLOCKS_DDL = (
    "first_doc_id long, last_doc_id long, doc_ids array<long>, byte_offsets array<int>, token_offsets array<long>,"
    " frames binary"
)


def train_dictionary(
    docs: DataFrame,
    encoder: Encoder,
    size: int = 64 << 10,
    sample_rows: int = 2000,
    sample_bytes: int = 4096,
) -> bytes:
    """Train a dictionary on the first `sample_bytes` of token ids from each of up to `sample_rows` random documents.

    If the sample is too small to train on, its raw bytes are used as the dictionary.
    """
    token_ids = arrow_udf(encoder.encode, "binary")(text_or_empty())
    sample = take_sample(docs, sample_rows).select(
        substring(token_ids, 1, sample_bytes).alias("ids")
    )
    id_arrays = [
        bytes(row.ids)
        for row in sample.orderBy(xxhash64("ids")).limit(sample_rows).collect()
    ]
    try:
        return zstandard.train_dictionary(size, id_arrays, k=256, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(id_arrays)[:size]


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    dictionary: bytes | None = None,
    level: int = 3,
) -> None:
    """Tokenize each document and write the token ids to the new directory `path`, sorted by ascending `doc_id`.

    By default the dictionary is trained on `docs`. Documents are range-partitioned and sorted once, and each task
    streams its partition into blocks. Null or empty text encodes to just the end token. Null document ids sort
    last, ties are broken by a hash of the text, and duplicate rows are preserved. Other columns are ignored.
    """
    spark = docs.sparkSession
    files = Files(docs.sparkSession, path)
    dictionary = train_dictionary(docs, encoder) if dictionary is None else dictionary
    digest = hashlib.sha256(dictionary).hexdigest()
    files.create_bytes(f"{path}/dictionary.zstd", dictionary)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        )
        tokens_written = 0
        for batch in batches:
            id_arrays = encoder.encode(batch["text"]).to_pylist()
            token_offsets = tokens_written + lengths_to_offsets(
                [len(ids) // encoder.id_bytes for ids in id_arrays]
            )
            yield _blocks(
                batch["doc_id"].to_pylist(),
                [compressor.compress(ids) for ids in id_arrays],
                token_offsets,
            )
            tokens_written = token_offsets[-1]

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    blocks = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(compress_partition, _BLOCKS_DDL)
    )
    blocks = blocks.withColumns(
        {"part": spark_partition_id(), "dictionary_sha256": lit(digest)}
    )
    blocks.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        f"{path}/blocks"
    )

    token_counts = (
        spark.read.parquet(f"{path}/blocks")
        .groupBy("part")
        .agg(F.max(array_max("token_offsets")).alias("n"))
    )
    tokens_before = F.sum("n").over(Window.orderBy("part")) - col("n")
    token_counts.select("part", tokens_before.alias("tokens_before")).write.parquet(
        f"{path}/parts"
    )
    manifest = {
        "id_bytes": encoder.id_bytes,
        "end_id": encoder.end_id,
        "dictionary_sha256": digest,
    }
    files.create_text(f"{path}/manifest.json", json.dumps(manifest))


class TokenFiles:
    """Reader for a completed `write_token_files` directory. Raises an error on a dictionary hash mismatch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        files = Files(spark, path)
        manifest = json.loads(files.read_text(f"{path}/manifest.json"))
        self._spark, self._path = spark, path
        self.id_bytes = manifest["id_bytes"]
        self.dictionary_sha256 = manifest["dictionary_sha256"]
        self.dictionary = files.read_bytes(f"{path}/dictionary.zstd")
        if hashlib.sha256(self.dictionary).hexdigest() != self.dictionary_sha256:
            raise ValueError(
                f"The dictionary in {path} is not the one that its manifest names."
            )

    def read(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Read `doc_id`, `start` (global token offset), `n_tokens` and binary `ids` for all or a few documents."""
        blocks = self._spark.read.parquet(f"{self._path}/blocks")
        if doc_ids is not None:
            blocks = blocks.filter(
                any_of(
                    (col("first_doc_id") <= n) & (col("last_doc_id") >= n)
                    for n in doc_ids
                )
            )
        partition_offsets = self._spark.read.parquet(f"{self._path}/parts")
        frames = when(
            col("dictionary_sha256") == self.dictionary_sha256, col("frames")
        ).otherwise(raise_error("A block was compressed with another dictionary."))
        docs = blocks.join(partition_offsets, "part", "left").select(
            inline_outer(bind_once(frames, _unpack_documents))
        )
        if doc_ids is not None:
            docs = docs.filter(col("doc_id").isin(list(doc_ids)))
        dictionary = self.dictionary

        @arrow_udf("binary")
        def decompress(compressed_frames: pa.Array) -> pa.Array:
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            return pa.array(
                map(decompressor.decompress, compressed_frames.to_pylist()), pa.binary()
            )

        return docs.withColumn("ids", decompress("frame")).drop("frame")


def _blocks(
    doc_ids: list[int | None], frames: list[bytes], token_offsets: np.ndarray
) -> pa.RecordBatch:
    frame_sizes = np.array([len(frame) for frame in frames])
    blocks = []
    for block_slice in batch_slices(frame_sizes, _BLOCK_BYTES):
        non_null_ids = [doc_id for doc_id in doc_ids[block_slice] if doc_id is not None]
        blocks.append(
            {
                "first_doc_id": min(non_null_ids, default=None),
                "last_doc_id": max(non_null_ids, default=None),
                "doc_ids": doc_ids[block_slice],
                "byte_offsets": lengths_to_offsets(frame_sizes[block_slice]).tolist(),
                "token_offsets": token_offsets[
                    block_slice.start : block_slice.stop + 1
                ].tolist(),
                "frames": b"".join(frames[block_slice]),
            }
        )
    return pa.RecordBatch.from_pylist(blocks, _BLOCKS)


def _unpack_documents(frames: Column) -> Column:
    byte_offsets = col("byte_offsets")
    token_offsets = col("token_offsets")
    return transform(
        "doc_ids",
        lambda doc_id, i: struct(
            doc_id.alias("doc_id"),
            (col("tokens_before") + token_offsets[i]).alias("start"),
            (token_offsets[i + 1] - token_offsets[i]).alias("n_tokens"),
            frames.substr(
                byte_offsets[i] + 1, byte_offsets[i + 1] - byte_offsets[i]
            ).alias("frame"),
        ),
    )
