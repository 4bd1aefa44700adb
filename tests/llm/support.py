"""Helpers for building and checking small document DataFrames. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, physical_plan

# Output and intermediate column names used by the operators, plus some that need special quoting.
CLASHING_NAMES = """
    block bucket column component contaminated copies digest draw group_size head ids item_ids key kept lang_pred
    leader length n_hit n_links n_words number offset part pii_spans rank rejected_by row score shard signature slot
    start stratum text_id turns _share _number a.b c`d
""".split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ba ko mi tu re sa lo ne di pu é ß"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def create_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and IDs, and 1- to 4-byte characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (None, generate_text(1, 40)),
        (None, None),
        (4, generate_text(1, 40)),
        (4, generate_text(1, 40)),
        (4, generate_text(2, 40)),
        (-(2**63), "?!"),
        (2**62, "﻿Ä😀 \x00 İstanbul 東京 x \r\n" + generate_text(3, 30)),
        (5, generate_text(4, long_text_words)),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def assert_columns_untouched(rows: list[dict], except_for: Iterable[str] = ()) -> None:
    assert rows and all(
        row[name] == name
        for row in rows
        for name in set(CLASHING_NAMES) - set(except_for)
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        keyword in physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_texts_by_id(data_dir: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


def to_multiset(rows: Iterable) -> list[str]:
    return sorted(
        repr(sorted(row.items()) if isinstance(row, dict) else row) for row in rows
    )
