"""Streaming tests. Output tables must not depend on batch boundaries, restarts or crashes."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import SAMPLE_TIMESTAMP, configured, append_input_file, create_df
from trailspark.plans import trails
from trailspark.plans.extract_index import INDEX, ExtractIndex
from trailspark.schemas import CHANGES, NODES, RELATIONS, SAMPLES, WAYS, WINDOWS
from trailspark.sources.folder import TableFolder
from trailspark.streaming import edits
from trailspark.streaming.sinks import TriggerConfig, AggregateTable

STREAM_SOURCES = {
    "stream_element_state": CHANGES,
    "stream_track_candidates": CHANGES,
    "stream_trail_table": CHANGES,
    "stream_expired_tiles": CHANGES,
    "stream_route_edits_daily": CHANGES,
    "stream_window_contours": WINDOWS,
    "stream_dem_mosaic": SAMPLES,
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return Path(awkward.write_tables(tmp_path_factory.mktemp("awkward"), seed=3))


def test_late_stale_edit_does_not_restore_removed_trail(spark, tmp_path, target):
    trail_tags = {"kct_red": "yes"}
    road_tags = {"highway": "path"}
    for change_id, (way_id, version, tags) in enumerate(
        [(1, 2, trail_tags), (1, 3, road_tags), (1, 1, trail_tags), (2, 1, trail_tags)]
    ):
        change = {
            "change_id": change_id,
            "change_type": "modify",
            "element_type": "way",
            "edited_at": SAMPLE_TIMESTAMP,
        }
        append_input_file(
            tmp_path,
            CHANGES,
            [change | {"element_id": way_id, "version": version, "tags": tags}],
        )
    query = edits.follow_track_candidates(
        TableFolder(spark, str(tmp_path)), target, TriggerConfig(batch_size=1)
    )
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 3
    assert [row.osm_id for row in target.read(edits.LIVE_CANDIDATES).collect()] == [2]


def test_heavily_duplicated_row_is_deduplicated_before_shuffle(spark, tmp_path, target):
    change = {
        "change_type": "modify",
        "element_type": "node",
        "element_id": 1,
        "version": 1,
    }
    append_input_file(
        tmp_path,
        CHANGES,
        [change | {"change_id": i if i % 3 else 0} for i in range(30_000)],
    )
    query = edits.follow_element_state(TableFolder(spark, str(tmp_path)), target)
    query.awaitTermination()
    assert target.read(edits.ELEMENT_STATE).first().n_changes == 20_001
    (dedupe_state,) = (
        state
        for state in query.lastProgress["stateOperators"]
        if state["operatorName"] == "dedupe"
    )
    assert dedupe_state["customMetrics"]["numDroppedDuplicateRows"] < 10


def test_aggregate_table_rejects_out_of_order_batch_id(spark, target):
    totals = AggregateTable("visits", ["hut"], {"n": F.sum})
    batch_df = create_df(spark, "hut int, n long", [(1, 2), (1, 3)])
    for batch_id in (0, 1, 1):
        assert totals.add(target, batch_df, batch_id).first().n == 5
    with pytest.raises(RuntimeError, match="ends at batch 1"):
        totals.add(target, batch_df, 0)
    assert target.read("visits").first().n == 10


def test_single_edit_batch_skips_unrelated_files(spark, tmp_path, target):
    append_input_file(
        tmp_path, NODES, [(n, 19 + n / 1e4, 52.0, None, 1) for n in range(1, 402)]
    )
    append_input_file(
        tmp_path, WAYS, [(n, [n, n + 1], {"highway": "path"}, 1) for n in range(1, 401)]
    )
    routes = [
        (
            n,
            [{"type": "way", "ref": n, "role": ""}],
            {"type": "route", "kct_red": "yes"},
            1,
        )
        for n in range(1, 401)
    ]
    source = TableFolder(spark, append_input_file(tmp_path, RELATIONS, routes))
    trails.build_trail_map(source, target)
    index = ExtractIndex(source, target)

    def move_node(node_id):
        change = {
            "change_id": node_id,
            "change_type": "modify",
            "element_type": "node",
            "element_id": node_id,
            "version": 2,
        }
        changes_df = create_df(spark, CHANGES, [change | {"lon": 19.0, "lat": 52.1}])
        return sorted(
            row.osm_id
            for row in trails.refresh_tracks(
                source, target, changes_df, index=index
            ).collect()
        )

    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert move_node(10) == [9, 10]
    index_files = Path(target.path, INDEX).rglob("part-*.parquet")
    unrelated_files = [
        file for file in index_files if min(pq.read_table(file)["id"].to_pylist()) > 30
    ]
    assert len(unrelated_files) == 5 * 7
    track_files = Path(target.location(trails.TRACKS)).glob("part-*.parquet")
    unrelated_files += [
        file
        for file in track_files
        if min(pq.read_table(file)["osm_id"].to_pylist()) > 30
    ]
    assert len(unrelated_files) == 6 * 7
    for file in unrelated_files:
        file.write_text("Spoilt on purpose, so that reading it fails.")
    assert move_node(20) == [19, 20]
    assert (
        move_node(10) == []
    ), "the trails that the first edit changed are read as it left them"
