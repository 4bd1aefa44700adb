"""Tests for parsing, importing and updating raw OSM extracts. All XML is synthetic; some is deliberately malformed."""

import bz2
import gzip
import os
from datetime import UTC, datetime
from itertools import pairwise

import pytest

from tests import awkward, brute_force
from tests.support import (
    SAMPLE_TIMESTAMP,
    assert_same_rows,
    configured,
    append_input_file,
    create_df,
    open_tables,
    rows_of,
    run_sql,
)
from trailspark.functions.projection import utm_zone
from trailspark.functions.tags import TagStyle
from trailspark.operators.osm import relations
from trailspark.operators.osm.areas import multipolygon_areas, multipolygon_rings
from trailspark.operators.osm.relations import nested_ways
from trailspark.plans import osm as jobs
from trailspark.plans import trails as trail_jobs
from trailspark.queries import render_definition_sql
from trailspark.queries import osm as queries
from trailspark.queries.extraction import build_full_report
from trailspark.schemas import CHANGES, NODES, RELATIONS, WAYS, XML_FILES
from trailspark.sources import xml_splitting
from trailspark.sources.folder import TableFolder
from trailspark.sources.osm_xml import read_osm, read_xml_folder
from trailspark.sources.xml_parsing import Document
from trailspark.staging import stage_table

HUT_XML = """<osm>
 <node id="1" lat="52" lon="19" version="{version}" timestamp="2020-01-02T03:04:05">
  <tag k="name" v="old"/><tag k="name" v=" Chata &amp; {name} "/><tag k="orphan"/>
 </node>
 <wrapper><node id="2" lat="1" lon="1"/></wrapper>
 <way id="1"><nd ref="1"/><nd ref="x"/><nd/><nd ref="-7"/><member ref="3"/></way>
 <relation id="9007199254740993"><member type="way" ref="1" role="forward"/><member ref="2"/></relation>
</osm>"""


def _make_members(member_type, *refs, role=""):
    return [{"type": member_type, "ref": ref, "role": role} for ref in refs]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return TableFolder(
        spark, awkward.write_tables(tmp_path_factory.mktemp("awkward"), seed=5)
    )


def test_parse_xml_preserves_tags_and_references(spark, target):
    revisions = [(1, 3, "Żleb"), (2, 3, "Kôň"), (3, 2, "older"), (4, "?", "unknown")]
    files = create_df(
        spark,
        XML_FILES,
        [
            (i, f"{i}.osm", HUT_XML.format(version=v, name=name))
            for i, v, name in revisions
        ],
    )
    (node,), (way,), (relation,) = map(rows_of, jobs.parse_xml(files, target))
    assert (node["file_id"], node["tags"]) == (2, {"name": " Chata & Kôň "})
    assert node["edited_at"] == datetime(2020, 1, 2, 3, 4, 5, tzinfo=UTC)
    assert (way["file_id"], way["version"], way["refs"]) == (4, None, [1, -7])
    assert relation["id"] == 2**53 + 1
    assert relation["members"] == _make_members(
        "way", 1, role="forward"
    ) + _make_members("", 2)


def test_invalid_files_and_elements_are_quarantined(spark, target):
    valid_node = '<node id="1" lat="1" lon="1"/>'
    texts_by_reason = {
        "empty file": [None, ""],
        "not well-formed": [
            f"<osm>{valid_node}",
            f"<osm>{valid_node}</osm>junk",
            f"<osm>{valid_node}&nbsp;</osm>",
        ],
        "root is html, not osm": [f"<html><osm>{valid_node}</osm></html>"],
        "bad id": [
            f"<osm><way {attribute}/></osm>"
            for attribute in ("", 'id="0"', 'id="1.0"', f'id="{2**63}"')
        ],
        "bad position": [
            f'<osm><node id="1" lon="1" lat="{lat}"/></osm>'
            for lat in ("1,5", "90.1", "NaN", "1d")
        ],
    }
    cases = [
        (reason, text) for reason, texts in texts_by_reason.items() for text in texts
    ]
    extract = jobs.parse_xml(
        create_df(
            spark, XML_FILES, [(i, "f", text) for i, (_, text) in enumerate(cases)]
        ),
        target,
    )
    reasons = [
        row["reason"].split(":")[0]
        for row in rows_of(target.read(jobs.QUARANTINE).orderBy("file_id"))
    ]
    assert reasons == [reason for reason, _ in cases] and extract.stacked().isEmpty()


def test_accepted_elements_match_reference_parser(spark, data, duck):
    accepted = {
        (r["element_type"], r["id"])
        for r in rows_of(queries.read_osm(spark, data))
        if r["reason"] is None
    }
    assert accepted == {
        (element["element_type"], element["id"])
        for element in brute_force.xml_elements(duck)
    }


@pytest.mark.parametrize("part_bytes", [1, 150])
def test_splitting_large_files_preserves_parsed_rows(spark, source, part_bytes):
    ignored_xml = (
        '<!-- <node id="8"/> --><![CDATA[<way id="9"/>]]><x><way id="10"/></x>'
    )
    edge_case_xml = (
        HUT_XML.format(version=1, name="&hut;")
        .replace("<way", f"{ignored_xml}<way")
        .replace("<osm>", f"<osm>{ignored_xml}")
    )
    doctype = '<!-- <way --><!DOCTYPE osm [<!ENTITY hut "Żleb">]>'
    texts = [doctype + edge_case_xml, doctype + edge_case_xml[:-1], "<osm/>"]
    files = source.read(XML_FILES).union(
        create_df(spark, XML_FILES, [(-i, "f", text) for i, text in enumerate(texts)])
    )
    unsplit_df, split_df = (
        read_osm(files, size).selectExpr("to_json(struct(*)) AS row")
        for size in (10**9, part_bytes)
    )
    assert_same_rows(split_df, unsplit_df)


def test_document_is_split_at_element_boundaries():
    document = Document(
        1, "f", b"<osm a='1'>" + b"<way id='1'/>" * 6 + b"</osm>", None, 0
    )
    assert [part.content for part in document.parts(20)] == [
        b"<osm a='1'><way id='1'/><way id='1'/></osm>"
    ] * 3


def test_reads_folder_of_plain_and_compressed_files(spark, tmp_path, target):
    def make_document(node_id, name):
        text = f'<?xml version="1.0" encoding="ISO-8859-2"?><osm><node id="{node_id}" lat="1" lon="1">'
        return f'{text}<tag k="name" v="{name}"/></node></osm>'.encode("iso-8859-2")

    files = {
        "z.osm": make_document(1, "earlier"),
        "a.xml": make_document(1, "Żleb"),
        "b.osm.gz": gzip.compress(make_document(2, "gzip")),
        "c.osm.bz2": bz2.compress(make_document(3, "bzip2")),
        "d.osm.gz": gzip.compress(make_document(4, "cut off"))[:-12],
        "notes.txt": make_document(5, "not an extract"),
    }
    (folder := tmp_path / "downloads").mkdir()
    for mtime_offset, (name, content) in enumerate(files.items()):
        (folder / name).write_bytes(content)
        os.utime(folder / name, (1000 + mtime_offset, 1000 + mtime_offset))
    nodes = jobs.parse_xml(read_xml_folder(spark, str(folder)), target).nodes
    assert [node["tags"]["name"] for node in rows_of(nodes.orderBy("id"))] == [
        "Żleb",
        "gzip",
        "bzip2",
    ]
    assert target.read(jobs.QUARANTINE).count() == 1


def _parse_files(spark, folder, **options):
    parsed_df = read_osm(read_xml_folder(spark, str(folder), **options))
    return parsed_df.selectExpr(
        "substring_index(file_name, '/', -1) AS name",
        "substring_index(reason, ':', 1) AS reason",
        "to_json(struct(* EXCEPT (file_name, reason))) AS row",
    )


def test_parallel_read_of_large_files_matches_whole_file_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(xml_splitting, "PIECE_BYTES", 200)
    refs = "".join(f'<nd ref="{i}"/>' for i in range(200))
    nodes = "\r\n".join(
        f'<node id="{i}" lat="1" lon="2"><tag k="name" v="Żleb > {i}"/></node>'
        for i in range(90)
    )
    valid_xml = f'<?xml version="1.0"?><osm version="0.6"><bounds/>{nodes}<way id="1">{refs}</way><way id="2"/></osm>\n'
    entities = """<!DOCTYPE osm [<!ENTITY z "Żleb"><!ENTITY w "<way id='7'/>">]>"""
    files = {
        "good.osm": valid_xml,
        "no elements.osm": f"<osm>{'<note/>' * 200}</osm>",
        "small.osm": '<osm><way id="3"/></osm>',
        "cut-off.osm": valid_xml[:-3],
        "damaged.osm": valid_xml.replace('id="45"', 'id="45'),
        "other-root.osm": valid_xml.replace("osm", "html"),
        "comments.osm": f"<!-- {nodes} --><osm><way id='1'/><!-- <![CDATA[ {nodes} -->{nodes}</osm><!-- {nodes} -->",
        "cdata.osm": f"<osm><![CDATA[ <!-- </osm> {nodes} ]]><way a='/> -->'></way><?x {nodes} ?>{nodes}</osm>",
        "nested.osm": f"<osm><old>{nodes}</old><way id='1'>{nodes}</way><way id='2'/></osm>",
        "entities.osm": f"{entities}<osm>&w;{nodes.replace('Żleb', '&z;')}</osm>",
        "open-comment.osm": f"<osm>{nodes}<!-- {nodes}</osm>",
        "two-roots.osm": f"<osm>{nodes}</osm><osm>{nodes}</osm>",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "good.osm.gz").write_bytes(gzip.compress(valid_xml.encode()))
    (tmp_path / "cut-off.osm.gz").write_bytes(gzip.compress(valid_xml.encode())[:-40])
    for encoding in ("ISO-8859-2", "UTF-16"):
        (tmp_path / f"{encoding}.osm").write_bytes(
            valid_xml.replace("?>", f' encoding="{encoding}"?>').encode(encoding)
        )
    unsplit_rows = rows_of(_parse_files(spark, tmp_path))
    small_partition_settings = {
        "spark.sql.files.maxPartitionBytes": "2999",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "11",
    }
    with configured(spark, small_partition_settings):
        assert_same_rows(
            _parse_files(spark, tmp_path, whole_file_bytes=100), unsplit_rows
        )
    rejected = {
        "cut-off.osm",
        "cut-off.osm.gz",
        "damaged.osm",
        "other-root.osm",
        "open-comment.osm",
        "two-roots.osm",
    }
    assert {
        row["name"] for row in unsplit_rows if row["reason"] not in (None, "bad id")
    } == rejected


def test_bzip2_file_is_read_by_multiple_tasks(spark, tmp_path, monkeypatch):
    # A piece size this large yields one document per task.
    monkeypatch.setattr(xml_splitting, "PIECE_BYTES", 10**9)
    text = "".join(
        f'<node id="{i}" lat="{i % 89}.{i**3}" lon="1"/>\n' for i in range(1, 12_001)
    )
    (tmp_path / "area.osm.bz2").write_bytes(
        bz2.compress(f"<osm>{text}</osm>".encode(), compresslevel=1)
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "15k"}):
        assert read_xml_folder(spark, str(tmp_path), whole_file_bytes=100).count() > 5
        assert_same_rows(
            _parse_files(spark, tmp_path, whole_file_bytes=100),
            _parse_files(spark, tmp_path),
        )


def test_import_uses_custom_style_and_projection(spark, target):
    style = TagStyle(
        ("it's", "seats:max"), (), (), ("seats:max",), (("it's", "a\\b", 3),)
    )
    tag_sets = [
        {"it's": "a\\b", "seats:max": " 12", "name": "dropped"},
        {"name": "no style tag"},
    ]
    nodes = create_df(
        spark,
        NODES,
        [
            {"id": i, "lon": 21.0, "lat": 0.0, "tags": tags}
            for i, tags in enumerate(tag_sets)
        ],
    )
    columns = {
        "it's": "a\\b",
        "seats_max": 12,
        "z_order": 3,
        "n_style_tags": 2,
        "srid": 25834,
    }
    points = jobs.Importer(target, style, utm_zone(34)).points(nodes)
    assert rows_of(points) == [{"osm_id": 0, "x": 500_000, "y": 0, **columns}]


def test_tag_style_rejects_computed_column_names():
    with pytest.raises(ValueError, match="z_order"):
        TagStyle(node_keys=("name", "z_order"))


def test_assembles_multipolygons_from_ways_in_any_order_and_direction(spark, tmp_path):
    vertices = [(0, 0), (5, 0), (9, 0), (9, 9), (5, 9), (0, 9), (2, 2), (3, 2), (3, 3)]
    append_input_file(
        tmp_path,
        NODES,
        [(i, 19 + x / 1000, 52 + y / 1000) for i, (x, y) in enumerate(vertices, 1)],
    )
    append_input_file(
        tmp_path,
        WAYS,
        enumerate(
            [[1, 2, 3], [5, 4, 3], [5, 6, 1], [7, 8, 9, 7], [7, 8, 99, 7], [7]], 1
        ),
    )
    outer_ring = _make_members("way", 3, 1, 2, 1)
    member_lists = [
        outer_ring + _make_members("way", way, role="inner") for way in (4, 5, 6, 77)
    ]
    member_lists += [
        outer_ring + _make_members("way", 4),
        outer_ring[1:],
        _make_members("way", 4, role="inner"),
        None,
    ]
    folder = append_input_file(
        tmp_path,
        RELATIONS,
        [
            (i, members, {"type": "multipolygon"})
            for i, members in enumerate(member_lists)
        ],
    )

    extract = jobs.read_extract(TableFolder(spark, folder))
    areas = rows_of(
        multipolygon_areas(
            extract.relations, multipolygon_rings(extract, segments_per_part=2)
        )
    )
    assert {row["id"] for row in areas if row["assembled"]} == {0, 4}
    assert_same_rows(areas, brute_force.assemble_multipolygons(open_tables(folder)))


def test_nested_ways_handles_deep_nesting_and_cycles(spark):
    tags = {1: {"type": "route"}}
    rows = [
        (
            parent,
            _make_members("relation", child, parent, 999)
            + _make_members("way", parent),
            tags.get(parent),
        )
        for parent, child in pairwise([*range(1, 41), 1])
    ]
    expected = [
        {"rel_id": 1, "way_id": i, "depth": i - 1, "via_id": i} for i in range(1, 41)
    ]
    assert_same_rows(nested_ways(create_df(spark, RELATIONS, rows)), expected)


def test_nested_ways_skips_relations_unreachable_from_routes(spark, monkeypatch):
    staged_counts = []

    def stage_and_count(df, name):
        staged_counts.append((staged_df := stage_table(df, name)).count())
        return staged_df

    monkeypatch.setattr(relations, "stage_table", stage_and_count)
    chain = [
        (parent, _make_members("relation", parent + 1), None)
        for parent in range(1, 201)
    ]
    assert (
        nested_ways(
            create_df(
                spark,
                RELATIONS,
                [*chain, (900, _make_members("way", 5), {"type": "route"})],
            )
        ).count()
        == 1
    )
    assert sum(staged_counts) <= len(chain) + 1


def test_unbridged_crossings_exclude_bridges_fords_and_tunnels(spark, tmp_path):
    endpoints = [
        (10 * n + end, 19 + n / 100, 51.99 + end / 50)
        for n in range(1, 6)
        for end in (0, 1)
    ]
    append_input_file(tmp_path, NODES, [(1, 19.0, 52.0), (2, 19.1, 52.0), *endpoints])
    append_input_file(tmp_path, RELATIONS, [])
    crossing_tags = {
        1: {},
        2: {"bridge": "yes"},
        3: {"ford": "yes"},
        4: {"ford": "no"},
        5: {"tunnel": "culvert"},
    }
    trails = [
        (n, [10 * n, 10 * n + 1], {"kct_red": "yes", **tags})
        for n, tags in crossing_tags.items()
    ]
    folder = append_input_file(
        tmp_path, WAYS, [(99, [1, 2], {"waterway": "stream"}), *trails]
    )
    expected = [
        {
            "osm_id": n,
            "obstacle_id": 99,
            "obstacle": "waterway=stream",
            "n_crossings": 1,
        }
        for n in (1, 4)
    ]
    assert_same_rows(queries.unbridged_trail_crossings(spark, folder), expected)


def test_approx_distinct_counts_are_within_tolerance(spark, data, duck):
    exact_counts_sql = f"""
        SELECT tag_key, count(DISTINCT tag_value) AS n_values, count(DISTINCT uid) AS n_mappers
        FROM ({render_definition_sql("tag_rows")}) GROUP BY tag_key
    """
    estimates = {
        row["tag_key"]: row
        for row in rows_of(queries.approx_tag_value_counts(spark, data))
    }
    for row in run_sql(duck, exact_counts_sql):
        estimate = estimates.pop(row.pop("tag_key"))
        assert all(
            abs(estimate[name] - count) <= 0.05 * count for name, count in row.items()
        )
    assert not estimates


def _contents(store):
    return (
        jobs.read_extract(store).stacked().selectExpr("to_json(struct(*)) AS element")
    )


def test_apply_changes_recovers_from_interrupted_merge_and_is_idempotent(
    source, target, tmp_path, monkeypatch
):
    uninterrupted = TableFolder(target.spark, str(tmp_path / "uninterrupted"))
    for store in (uninterrupted, target):
        jobs.store_extract(source, store)
    jobs.apply_changes(uninterrupted, source.read(CHANGES))

    original_merge = target.merge
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            target,
            "merge",
            lambda name, *args: (
                1 / 0 if name == WAYS.name else original_merge(name, *args)
            ),
        )
        jobs.apply_changes(target, source.read(CHANGES))
    assert (
        target.read(WAYS).count() == source.read(WAYS).select("id").distinct().count()
    )
    for _ in range(2):
        jobs.apply_changes(target, source.read(CHANGES))
        assert_same_rows(_contents(target), _contents(uninterrupted))


def test_incremental_track_refresh_matches_full_rebuild(source, target, tmp_path):
    rebuilt = TableFolder(target.spark, str(tmp_path / "rebuilt"))
    jobs.store_extract(source, rebuilt)
    jobs.apply_changes(rebuilt, source.read(CHANGES))
    trail_jobs.build_trail_map(source, target)

    assert not trail_jobs.refresh_tracks(source, target, source.read(CHANGES)).isEmpty()
    assert trail_jobs.refresh_tracks(source, target, source.read(CHANGES)).isEmpty()
    expected = build_full_report(trail_jobs.build_trail_map(rebuilt, rebuilt))
    assert_same_rows(build_full_report(target.read(trail_jobs.TRACKS)), expected)
    trail_jobs.export_tracks(target, target)
    assert_same_rows(
        build_full_report(
            target.spark.read.parquet(f"{target.path}/planet_osm_track.parquet")
        ),
        expected,
    )


def test_reapplying_change_feed_reports_the_same_changes(source, target):
    first, second = (
        rows_of(queries.apply_osm_changes(source.spark, source.path, target.path))
        for _ in range(2)
    )
    assert any(row["changed"] for row in first)
    assert_same_rows(second, first)


def test_change_feeds_accumulate_until_trail_table_is_rebuilt(spark, tmp_path, target):
    append_input_file(tmp_path, NODES, [(1, 19.0, 52.0), (2, 19.1, 52.0)])
    append_input_file(tmp_path, RELATIONS, [])
    source = TableFolder(
        spark,
        append_input_file(
            tmp_path, WAYS, [(way, [1, 2], {"highway": "path"}, 1) for way in (1, 2)]
        ),
    )

    def refresh(element_type, element_id, version, **fields):
        change = {
            "change_id": version,
            "change_type": "modify",
            "version": version,
            **fields,
        }
        changes_df = create_df(
            spark,
            CHANGES,
            [change | {"element_type": element_type, "element_id": element_id}],
        )
        return {
            row["osm_id"]: row["operation"]
            for row in rows_of(trail_jobs.refresh_tracks(source, target, changes_df))
        }

    route_tags = {"type": "route", "kct_red": "yes"}
    trail_jobs.build_trail_map(source, target)
    assert refresh(
        "relation", 9, 2, tags=route_tags, members=_make_members("way", 1)
    ) == {1: "insert"}
    assert refresh(
        "relation", 9, 3, tags=route_tags, members=_make_members("way", 2)
    ) == {1: "delete", 2: "insert"}
    trail_jobs.build_trail_map(source, target)
    assert refresh(
        "relation", 9, 1, tags=route_tags, members=_make_members("way", 1)
    ) == {1: "insert"}


def test_build_trail_map_reimports_only_when_extract_changes(spark, tmp_path, target):
    append_input_file(tmp_path, NODES, [(1, 19.0, 52.0), (2, 19.1, 52.0)])
    append_input_file(tmp_path, RELATIONS, [])
    source = TableFolder(
        spark,
        append_input_file(
            tmp_path, WAYS, [(1, [1, 2], {"kct_red": "major"}, 1, SAMPLE_TIMESTAMP)]
        ),
    )
    trail_jobs.build_trail_map(source, target)
    initial_location = target.location("planet_osm_line")
    assert (
        trail_jobs.build_trail_map(source, target).count() == 1
        and target.location("planet_osm_line") == initial_location
    )

    append_input_file(tmp_path, WAYS, [(2, [2, 1], {"kct_blue": "yes"})])
    assert trail_jobs.build_trail_map(source, target).count() == 2
