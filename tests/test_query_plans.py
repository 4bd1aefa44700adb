"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from tests.catalogue import QUERIES
from tests.support import configured, physical_plan
from trailspark.functions.projection import project_coordinates


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with configured(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        },
    ):
        yield


@pytest.mark.parametrize(
    "name", ["normalize_markings", "direct_ways", "contours_at_scale", "contour_labels"]
)
def test_row_level_queries_use_one_scan_and_no_shuffle(spark, data, name):
    plan = physical_plan(QUERIES[name](spark, data))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("name", ["contour_segments", "dem_hillshade", "warp_dem"])
def test_grid_queries_use_one_shuffle(spark, data, name):
    assert physical_plan(QUERIES[name](spark, data)).count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "tracks_full",
        "tracks_simple",
        "assemble_ways",
        "crossing_contours",
        "contours_in_windows",
    ],
)
def test_queries_use_equi_joins_and_codegen_fits_jit_limit(spark, data, name):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        execution = QUERIES[name](spark, data)._jdf.queryExecution()
        generated_code = spark._jvm.PythonSQLUtils.explainString(execution, "codegen")
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow", execution.executedPlan().toString()
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) <= 8000


def test_trail_selection_pushes_down_filters_and_prunes_geometry(spark, data):
    plan = physical_plan(QUERIES["relation_routes"](spark, data))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert (
        "IsNotNull(osmc_symbol)" in pushed_filters
        and "LessThan(osm_id,0)" in pushed_filters
        and "way:" not in read_schema
    )


def test_filter_does_not_recompute_coordinate_projection(spark):
    projected_df = project_coordinates(
        spark.range(9).selectExpr("id / 2 AS lon", "id / 3 AS lat")
    )
    assert physical_plan(projected_df.filter("x > 0 AND y > 0")).count("ATAN2") == 1


@pytest.mark.parametrize("name", ["tracks_full", "tracks_simple"])
def test_trail_geometry_is_read_once(spark, data, name):
    assert (
        len(
            re.findall(
                r"ReadSchema: .*way:array", physical_plan(QUERIES[name](spark, data))
            )
        )
        == 1
    )


def test_exploded_node_references_are_never_broadcast(spark, data):
    assert "Broadcast" not in physical_plan(QUERIES["assemble_ways"](spark, data))
