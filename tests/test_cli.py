"""End-to-end CLI tests, from downloaded source files to renderer inputs."""

import json
from itertools import product

import pytest
from pyspark.errors import PySparkException

from tests.support import append_input_file, make_line, rows_of
from trailspark.cli import main
from trailspark.plans.database import FETCHABLE_TABLES
from trailspark.queries.catalogue import QUERIES
from trailspark.schemas import CONTOUR_TEXT, CONTOURS, SAMPLES, MissingColumnsError
from trailspark.sources.folder import TableFolder

# Minimal synthetic OSM extract.
EXTRACT = """<osm>
 <node id="1" lat="52.001" lon="21.001"><tag k="tourism" v="alpine_hut"/></node>
 <node id="2" lat="52.001" lon="21.002"/>
 <way id="5"><nd ref="1"/><nd ref="2"/><tag k="highway" v="path"/></way>
 <relation id="9">
  <member type="way" ref="5" role=""/>
  <tag k="type" v="route"/><tag k="name" v="Ridge"/><tag k="osmc:symbol" v="red:white:red_bar"/>
 </relation>
</osm>"""


def test_individual_commands_build_styled_contours_from_samples(tmp_path, target):
    samples = [
        ("a", 19 + east / 2000, 52 + north / 2000, 7 * east)
        for east, north in product(range(20), repeat=2)
    ]
    main(["prepare-dem", append_input_file(tmp_path, SAMPLES, samples), target.path])
    main(["trace-contours", target.path, target.path, "--interval", "50"])
    main(["load-contours", target.path, target.path])
    main(["style-contours", target.path, target.path, "--scales", "10000"])
    assert {row["layer"] for row in rows_of(target.read("contour_features"))} == {
        "contours_50",
        "contours_100",
    }


def test_reports_use_grid_of_imported_raster(tmp_path, target):
    (export_dir := tmp_path / "exports").mkdir()
    nodata_heights = {(0, 0): "nan", (2, 2): "-1"}
    grid_points = product(range(3), repeat=2)
    xyz_lines = (
        f"{1012.5 + 25 * col} {-37.5 + 25 * row} {nodata_heights.get((col, row), 25 * col)}"
        for col, row in grid_points
    )
    (export_dir / "dem.xyz").write_text("\n".join(xyz_lines))
    main(
        [
            "import-dem",
            str(export_dir),
            target.path,
            "--cell-size",
            "25",
            "--no-data",
            "-1",
        ]
    )
    main(
        [
            "report",
            target.path,
            target.path,
            "--query",
            "dem_hillshade",
            "--format",
            "json",
        ]
    )
    (point,) = rows_of(target.read("reports/dem_hillshade"))
    assert (point["grid_col"], point["grid_row"], point["slope_deg"]) == (
        41,
        -1,
        pytest.approx(45),
    )

    main(["report", target.path, target.path, "--query", "fill_dem_voids"])
    assert (
        target.read("reports/fill_dem_voids").count() == 2
        and "fill_round" in target.read("dem").columns
    )
    with pytest.raises(PySparkException, match="not on a grid of 30.0 m"):
        main(["import-dem", str(export_dir), target.path, "--cell-size", "30"])


def test_loads_contours_from_multiple_csv_files(tmp_path, target):
    (export_dir := tmp_path / "exports").mkdir()
    (export_dir / "a.csv").write_text(
        'WKT,ID,elev\n"LINESTRING (0 0,3 4)","0",640.5\n"POINT (1 1)","1",650\n'
    )
    (export_dir / "b.csv").write_text('WKT,ID,elev\n"LINESTRING (3 4,9 9)","0",\n')
    main(["load-contours", str(export_dir), target.path, "--csv", "elev"])
    loaded = rows_of(target.read("contour"))
    assert {row["height"] for row in loaded} == {640.5, None} and len(
        {row["fid"] for row in loaded}
    ) == 2
    assert [row["wkt"] for row in rows_of(target.read("contour_quarantine"))] == [
        "POINT (1 1)"
    ]
    with pytest.raises(MissingColumnsError, match="height"):
        main(["load-contours", str(export_dir), target.path, "--csv", "height"])


def test_map_tables_round_trip_through_database(spark, tmp_path, target, database_url):
    (download_dir := tmp_path / "downloads").mkdir()
    (download_dir / "area.osm").write_text(EXTRACT)
    main(["import", str(download_dir), target.path])
    main(
        [
            "load-contours",
            append_input_file(
                tmp_path, CONTOUR_TEXT, [(1, 640.5, "LINESTRING (0.1 0,3 4)")]
            ),
            target.path,
        ]
    )
    main(
        [
            "to-database",
            target.path,
            database_url,
            "--write",
            "planet_osm_point",
            "planet_osm_polygon",
            *FETCHABLE_TABLES,
        ]
    )
    assert (
        spark.read.jdbc(database_url, "planet_osm_point").first().tourism
        == "alpine_hut"
    )
    assert {"osmc:symbol", "addr:housenumber"} <= set(
        spark.read.jdbc(database_url, "planet_osm_line").columns
    )
    assert spark.read.jdbc(database_url, "contour").columns == [
        "gid",
        "fid",
        "height",
        "the_geom",
        "srid",
    ]

    fetched = TableFolder(spark, str(tmp_path / "fetched"))
    main(["from-database", database_url, fetched.path, "--read", *FETCHABLE_TABLES])
    for table in FETCHABLE_TABLES.values():
        expected, actual = (
            rows_of(folder.read(table).orderBy(table.schema.names[0]))
            for folder in (target, fetched)
        )
        assert expected and actual == expected


def test_style_contours_applies_custom_style(tmp_path, target):
    rule = {
        "layer": "quarter",
        "min_scale": 0,
        "max_scale": 20_000,
        "width": 2,
        "linejoin": None,
        "labelled": False,
    }
    style_path = tmp_path / "style.json"
    style_path.write_text(
        json.dumps({"layers": [{"name": "quarter", "step": 25}], "rules": [rule]})
    )
    source = append_input_file(
        tmp_path,
        CONTOURS,
        [
            (height, height, make_line((0, height), (900, height)))
            for height in (20, 75)
        ],
    )
    main(["style-contours", source, target.path, "--contour-style", str(style_path)])
    features = rows_of(
        target.read("contour_features").select("map_scale", "gid", "width")
    )
    assert features == [{"map_scale": 10_000, "gid": 75, "width": 2.0}]
    assert target.read("contour_label_positions").isEmpty()


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["fill-dem", "jdbc:derby:memory:none", "anywhere"],
            "source of fill-dem must be a folder",
        ),
        (
            ["to-database", "anywhere", "elsewhere", "--write", "contour"],
            "target of to-database must be a JDBC URL",
        ),
    ],
)
def test_wrong_source_or_target_type_reports_expected_type(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err


def test_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    entries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("  ")
    ]
    assert dict(entries) == {name: query.__doc__ for name, query in QUERIES.items()}
