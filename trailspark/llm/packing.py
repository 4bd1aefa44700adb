"""Pack tokenized documents into fixed-length training sequences with little padding."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from trailspark.functions.expressions import bind_once
from trailspark.llm.columns import text_or_empty
from trailspark.llm.packing_plan import Slot, plan_slots
from trailspark.llm.tables import rank_rows
from trailspark.llm.tokenizing import Encoder, id_lists
from trailspark.staging import stage_table

WINDOW = 2048


def pack_documents(
    docs: DataFrame, encoder: Encoder, window: int = WINDOW, max_padding: float = 0.02
) -> DataFrame:
    """Return one row per chunk: `doc_id`, `doc_tokens`, `start`, `length`, `sequence_id`, `offset` and binary `ids`.

    Each document is split into full windows and a remainder. Only the histogram of chunk lengths, at most `window`
    rows, is collected. `plan_slots` turns it into slots, and chunks are assigned to slots by length and rank.
    Chunks that cannot be packed within `max_padding` are split again at sequence boundaries, so only the last
    sequence can exceed that limit. With `max_padding=1`, a document that fits in a window is never split.

    Sequence ids and the token positions within each sequence are contiguous from 0. Null or empty text yields only
    the end token. Rows with null or duplicate ids, and duplicate rows, are all packed. Other columns are ignored.
    """
    tokenize = arrow_udf(encoder.encode, "binary")
    tokens = docs.select(
        col("doc_id").cast("long"), tokenize(text_or_empty()).alias("ids")
    ).withColumns(
        {
            "doc_tokens": (length("ids") / encoder.id_bytes).cast("long"),
            "draw": xxhash64("doc_id", "ids"),
            "row": monotonically_increasing_id(),
        }
    )
    tokens = stage_table(tokens, "tokens", compression="zstd")
    chunks = tokens.selectExpr(
        "draw",
        "row",
        "doc_tokens",
        f"explode(sequence(0L, doc_tokens - 1, {window})) AS start",
    )
    chunks = chunks.selectExpr(
        f"least({window}, doc_tokens - start) AS length", "draw", "row", "start"
    )
    placements = _assign_placements(
        rank_rows(chunks, ["length"], ["draw", "row", "start"]), window, max_padding
    )

    def attach_token_ids(ids: Column) -> Column:
        def slice_chunk(placement: Column) -> Column:
            byte_offset, byte_length = (
                (placement[name] * encoder.id_bytes).cast("int")
                for name in ("start", "length")
            )
            return placement.withField("ids", ids.substr(byte_offset + 1, byte_length))

        return transform("places", slice_chunk)

    return tokens.join(placements.hint("shuffle_hash"), "row").select(
        "doc_id", "doc_tokens", inline(bind_once("ids", attach_token_ids))
    )


def assemble_sequences(
    chunks: DataFrame, id_bytes: int, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return `input_ids` for each `sequence_id`, with the `doc_ids` and `lengths` of its chunks for attention masks.

    Sequences are padded to `window` unless their length is a power of two, which kernels accept without padding.
    """

    @arrow_udf("array<int>")
    def unpack_ids(ids: pa.Array) -> pa.Array:
        return id_lists(ids, id_bytes)

    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            unpack_ids(concatenated_ids).alias("input_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
    size = F.size("input_ids")
    padding = array_repeat(
        lit(pad_id), when(bit_count(size) == 1, 0).otherwise(window - size)
    )
    return sequences.withColumn("input_ids", concat("input_ids", padding))


def _assign_placements(
    ranked_chunks: DataFrame, window: int, max_padding: float
) -> DataFrame:
    """Return `places` for each `row`: an array of structs with `start`, `length`, `sequence_id` and `offset`."""
    slots = plan_slots(
        dict(ranked_chunks.groupBy("length").count().collect()), window, max_padding
    )
    columns = {
        name: pa.array([getattr(slot, name) for slot in slots], pa.int64())
        for name in Slot._fields
    }
    # Safe to broadcast: every pattern exhausts a length or a combination, so the window alone bounds the plan size.
    plan = broadcast(ranked_chunks.sparkSession.createDataFrame(pa.table(columns)))
    assigned_chunks = (
        ranked_chunks.join(plan, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn("nth", expr("rank - first_rank"))
        .withColumn(
            "position",
            expr("position + nth div abreast * stride + nth % abreast * length"),
        )
        .withColumn("fitting", expr(f"least(length, {window} - position % {window})"))
        .selectExpr(
            "row",
            "stack(2, start, fitting, position, start + fitting, length - fitting, position + fitting)"
            " AS (start, length, position)",
        )
        .filter("length > 0")
    )
    placement = expr(
        f"struct(start, length, position div {window} AS sequence_id, position % {window} AS offset)"
    )
    return assigned_chunks.groupBy("row").agg(collect_list(placement).alias("places"))
