"""Tests for table folder writes, merges, compaction and staging."""

import struct
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import create_df
from trailspark.parallel import run_concurrently
from trailspark.schemas import RELS, Table
from trailspark.sources import folder
from trailspark.staging import get_staging_dir, stage_table, temporary_staging


def _collect_sorted_tuples(df):
    return sorted(tuple(row) for row in df.collect())


def test_failed_write_preserves_previous_version(spark, target):
    target.replace("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        target.replace(
            "numbers",
            spark.range(0, 100, numPartitions=4).selectExpr("100 div (99 - id) AS id"),
        )
    assert _collect_sorted_tuples(target.read("numbers")) == [(0,), (1,), (2,)]


def test_replacing_table_from_itself_keeps_previous_snapshot_readable(spark, target):
    previous_df = target.replace("numbers", spark.range(2))
    location = target.location("numbers")
    target.replace("numbers", previous_df.selectExpr("id + 5 AS id"))
    assert (
        _collect_sorted_tuples(previous_df),
        _collect_sorted_tuples(target.read("numbers")),
    ) == ([(0,), (1,)], [(5,), (6,)])
    assert target.superseded("numbers") == [location]


def test_merges_apply_in_order_and_survive_compaction(spark, target, monkeypatch):
    monkeypatch.setattr(folder, "MAX_PENDING_MERGES", 3)
    expected = {}
    for batch in [
        {1: "a", 2: "b", 9: None},
        {2: None, 3: "c"},
        {2: "back", 3: None},
        {1: "z"},
        {1: None},
        {},
    ]:
        changes = [(key, value, value is None) for key, value in batch.items()]
        target.merge(
            "letters",
            create_df(
                spark, f"key int, value string, {folder.DELETED} boolean", changes
            ),
            ["key"],
        )
        expected |= batch
        assert _collect_sorted_tuples(target.read("letters")) == sorted(
            item for item in expected.items() if item[1]
        )


def test_small_merges_are_compacted_and_only_large_merges_rewrite_table(
    spark, target, monkeypatch
):
    monkeypatch.setattr(folder, "MAX_PENDING_MERGES", 2)
    base_df = spark.range(20_000).selectExpr("id AS key", "md5(string(id)) AS value")
    target.replace("letters", base_df)
    location = target.location("letters")
    for batch in [{0: None, 1: "a"}, {2: None, 1: "b"}, {-1: "new"}, {2: "back"}]:
        changes = [(key, value, value is None) for key, value in batch.items()]
        target.merge(
            "letters",
            create_df(
                spark, f"key long, value string, {folder.DELETED} boolean", changes
            ),
            ["key"],
        )
    expected = [(-1, "new"), (1, "b"), (2, "back")]
    assert (
        target.location("letters") == location
        and _collect_sorted_tuples(target.read("letters").filter("key < 3")) == expected
    )
    assert len({Path(file).parent for file in target.read("letters").inputFiles()}) == 2

    target.merge("letters", base_df.filter("key >= 10000"), ["key"])
    assert (
        target.location("letters") != location
        and _collect_sorted_tuples(target.read("letters").filter("key < 3")) == expected
    )


def test_missing_table_error_includes_table_name(target):
    with pytest.raises(FileNotFoundError, match="planet_osm_rels"):
        target.read(RELS)


def test_staging_on_cluster_requires_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_staging_dir(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_staging_dir(session) == "hdfs:///shared"


def test_temporary_staging_removes_only_tables_staged_in_context(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    outer_df = stage_table(spark.range(1), "kept")
    with temporary_staging():
        temp_dfs = [
            stage_table(outer_df, "a"),
            *run_concurrently(spark, lambda: stage_table(outer_df, "b")),
        ]
        assert all(
            exists_on_disk(df) and get_staging_dir(spark) in df.inputFiles()[0]
            for df in temp_dfs
        )
    assert exists_on_disk(outer_df) and not any(map(exists_on_disk, temp_dfs))
