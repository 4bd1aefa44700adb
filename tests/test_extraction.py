"""Tests for full and simple trail extraction and the jobs that publish their results."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_same_rows,
    append_input_file,
    create_df,
    make_line,
    rows_of,
)
from trailspark.functions.markings import IDENTITY_TAGS, KCT_COLUMNS, TRACK_TAGS
from trailspark.operators.trails.extraction import (
    select_track_candidates,
    tracks_full,
    tracks_simple,
)
from trailspark.plans import trails as jobs
from trailspark.schemas import LINES, RELS, MissingColumnsError, Table
from trailspark.sources.folder import TableFolder

ALPHA_ROUTE = {"route": "hiking", "network": "iwn", "name": "Alpha", "ref": "A"}
BETA_ROUTE = {
    "osm_id": -20,
    "route": "bicycle",
    "network": "rcn",
    "name": "Beta",
    "abandoned": "yes",
    "colour": "blue",
}
UNNAMED_ROUTE = {"route": "foot", "network": "rwn"}
LINE_ROWS = [
    {"osm_id": 1, "name": "Own", "kct_red": "major"},
    {"osm_id": 2, "name": "Road", "ref": "R2"},
    {"osm_id": 3, "way": make_line((0, 0), (1, 0))},
    {"osm_id": 3, "way": make_line((1, 0), (2, 0))},
    {"osm_id": 4, "kct_green": "local"},
    {"osm_id": 5, "name": "Other"},
    {"osm_id": 6, "marked_trail_black": "yes"},
    {
        "osm_id": -10,
        **ALPHA_ROUTE,
        "complete": "no",
        "osmc_symbol": "blue:white:blue_triangle",
    },
    BETA_ROUTE,
    BETA_ROUTE,
    {"osm_id": -30, **UNNAMED_ROUTE, "complete": "yes", "kct_yellow": "local"},
    {"osm_id": -40, "route": "bus", "name": "Bus"},
    {"osm_id": -60, **ALPHA_ROUTE},
    {"osm_id": -70, **ALPHA_ROUTE},
]
REL_ROWS = [
    (10, [1, 2, 99]),
    (20, [2, 3]),
    (30, [2, 6]),
    (40, [5]),
    (50, [5]),
    (60, []),
    (70, None),
]


def _collect_non_null_fields(tracks):
    rows = rows_of(tracks.orderBy("osm_id", "way").drop("way"))
    return [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]


@pytest.fixture
def source(spark, tmp_path):
    append_input_file(tmp_path, LINES, LINE_ROWS)
    return TableFolder(spark, append_input_file(tmp_path, RELS, REL_ROWS))


def test_full_extraction(source):
    assert _collect_non_null_fields(
        tracks_full(source.read(LINES), source.read(RELS))
    ) == [
        {
            "osm_id": 1,
            **ALPHA_ROUTE,
            "complete": "no",
            "kct_red": "yes",
            "kct_blue": "peak",
        },
        {
            "osm_id": 2,
            **UNNAMED_ROUTE,
            "complete": "no",
            "abandoned": "yes",
            "kct_yellow": "yes",
            "kct_blue": "bicycle",
        },
        {"osm_id": 3, "abandoned": "yes", "kct_blue": "bicycle"},
        {"osm_id": 3, "abandoned": "yes", "kct_blue": "bicycle"},
        {"osm_id": 4, "kct_green": "yes"},
        {"osm_id": 6, **UNNAMED_ROUTE, "kct_yellow": "yes"},
    ]


def test_simple_extraction(source):
    assert _collect_non_null_fields(
        tracks_simple(source.read(LINES), source.read(RELS))
    ) == [
        {"osm_id": 1, "name": "Alpha", "kct_blue": "yes"},
        {
            "osm_id": 2,
            "name": "Alpha - Beta - Beta",
            "kct_yellow": "yes",
            "kct_blue": "bicycle",
        },
        {"osm_id": 3, "name": "Beta - Beta", "kct_blue": "bicycle"},
        {"osm_id": 3, "name": "Beta - Beta", "kct_blue": "bicycle"},
        {"osm_id": 6, "name": "", "kct_yellow": "yes"},
    ]


@pytest.mark.parametrize("extract", [tracks_full, tracks_simple])
def test_extraction_preserves_geometry_of_any_type(source, extract):
    lines = source.read(LINES)
    tracks = extract(
        lines.withColumn("way", lines.osm_id.cast("string").cast("binary")),
        source.read(RELS),
    )
    assert all(row["way"] == str(row["osm_id"]).encode() for row in rows_of(tracks))


def _apply_routes_sequentially(lines, candidates, members_by_relation):
    tracks = [row for row in candidates if row["osm_id"] > 0]
    for route in sorted(
        (row for row in candidates if row["osm_id"] < 0), key=lambda row: -row["osm_id"]
    ):
        member_ids = members_by_relation.get(-route["osm_id"], [])
        new_ids = set(member_ids) - {track["osm_id"] for track in tracks}
        tracks += [
            {name: row.get(name) for name in route}
            for row in lines
            if row["osm_id"] in new_ids
        ]
        inherited_tags = [name for name in KCT_COLUMNS if route[name] is not None]
        inherited_tags += (
            IDENTITY_TAGS if route["network"] in ("e-road", "iwn", "rwn") else []
        )
        inherited_tags += [
            name
            for name, value in (("complete", "no"), ("abandoned", "yes"))
            if route[name] == value
        ]
        for track in tracks:
            if track["osm_id"] in member_ids:
                track.update({name: route[name] for name in inherited_tags})
    return [
        track
        | {name: "yes" for name in KCT_COLUMNS if track[name] in ("major", "local")}
        for track in tracks
    ]


_TAG_VALUES = {
    "route": ["hiking", "bus"],
    "network": ["iwn", "rwn", "lcn"],
    **dict.fromkeys(KCT_COLUMNS, ["major", "ski"]),
}
_TAGS_STRATEGY = st.fixed_dictionaries(
    {
        name: st.sampled_from([None, *_TAG_VALUES.get(name, ["yes", "no"])])
        for name in TRACK_TAGS
    }
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    tags=st.lists(_TAGS_STRATEGY, min_size=12, max_size=12),
    parts=st.dictionaries(
        st.integers(1, 6), st.lists(st.integers(1, 7), min_size=2), min_size=4
    ),
)
def test_full_extraction_matches_applying_routes_in_id_order(spark, tags, parts):
    rows = [
        {"osm_id": osm_id, **row_tags}
        for osm_id, row_tags in zip([-5, -4, -3, -2, -1, 1, 2, 2, 3, 4, 5, 6], tags)
    ]
    lines = create_df(spark, LINES, rows)
    expected = _apply_routes_sequentially(
        rows, rows_of(select_track_candidates(lines)), parts
    )
    assert_same_rows(
        tracks_full(lines, create_df(spark, RELS, parts.items())), expected
    )


@pytest.mark.parametrize(
    ("job", "n_rows"), [(jobs.extract_full, 6), (jobs.extract_simple, 5)]
)
def test_rerun_overwrites_previous_output(source, target, job, n_rows):
    job(source, target)
    job(source, target, srid=25834)
    assert [row["srid"] for row in rows_of(target.read(jobs.TRACKS))] == [
        25834
    ] * n_rows


def test_simple_extraction_records_statistics(source, target):
    jobs.extract_simple(source, target)
    stats = {
        row.pop("column_name"): row for row in rows_of(target.read(jobs.TRACK_STATS))
    }
    assert stats["kct_blue"] == {
        "n_rows": 5,
        "n_null": 1,
        "n_distinct": 2,
        "min_value": "bicycle",
        "max_value": "yes",
    }


def test_staged_candidates_are_reused_until_source_lines_change(
    source, target, tmp_path
):
    jobs.stage_candidates(source, target)
    staged_path = target.location(jobs.CANDIDATES)
    assert jobs.extract_full(source, target).count() == 6
    assert target.location(jobs.CANDIDATES) == staged_path

    append_input_file(tmp_path, LINES, [{"osm_id": 7, "kct_red": "yes"}])
    assert jobs.extract_full(source, target).count() == 7


def test_missing_column_error_includes_column_name(spark, tmp_path, target):
    append_input_file(tmp_path, RELS, REL_ROWS)
    source = TableFolder(
        spark, append_input_file(tmp_path, Table(LINES.name, LINES.schema[:-1]), [])
    )
    with pytest.raises(
        MissingColumnsError, match="planet_osm_line lacks the columns: colour"
    ):
        jobs.extract_full(source, target)
