"""Tests for elevation grids (DEMs). Tiles are kept small so that the tested features cross tile boundaries."""

import math
import random
import struct
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import product

import pytest
from pyspark.errors import PySparkException

from tests import brute_force
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    append_input_file,
    create_df,
    make_line,
    open_tables,
    rows_of,
)
from trailspark.functions.geometry import Box
from trailspark.operators.terrain.grid import Grid, drape
from trailspark.operators.terrain.prominence import summit_prominence
from trailspark.operators.terrain.relief import PERCENTILES, sheet_percentiles
from trailspark.operators.terrain.voids import fill_voids
from trailspark.operators.trails.surroundings import compute_walking_times
from trailspark.plans import terrain as jobs
from trailspark.queries import terrain as queries
from trailspark.schemas import DEM, LINES, SAMPLES
from trailspark.sources.folder import TableFolder


def _create_dem(spark, folder, elevation_fn):
    posts = [
        (col, row, elevation_fn(col, row))
        for col, row in product(range(-11, 12), repeat=2)
    ]
    path = append_input_file(
        folder, DEM, [post for post in posts if post[2] != "absent"]
    )
    return TableFolder(spark, path).read(DEM), open_tables(path)


def test_void_spanning_many_tiles_is_filled_from_its_boundary(spark, tmp_path):
    def get_elevation(col, row):
        if col == 9 or (col, row) == (0, 0):
            return "absent"
        return (
            float(col * row)
            if col == -11 or (col, row) == (3, 4)
            else [None, -9999.0][row & 1]
        )

    dem_df, duck = _create_dem(spark, tmp_path, get_elevation)
    filled_df = fill_voids(dem_df, tile_size=4, steps_per_pass=3)
    assert_same_rows(
        filled_df.filter("fill_round IS DISTINCT FROM 0"),
        brute_force.fill_dem_voids(duck),
        1e-9,
    )
    assert_same_rows(
        filled_df.filter("fill_round = 0").drop("fill_round"),
        dem_df.filter("elevation > -9999"),
    )


@pytest.mark.parametrize(("n_heights", "tile_size"), [(6, 3), (1000, 5)])
def test_prominence_is_independent_of_tiling_and_partitioning(
    spark, tmp_path, small_tasks, n_heights, tile_size
):
    rng = random.Random(n_heights)

    def get_elevation(col, _row):
        return (
            None
            if col == 6 or rng.random() < 0.1
            else float(rng.randrange(n_heights) - 3)
        )

    dem_df, duck = _create_dem(spark, tmp_path, get_elevation)
    assert_same_rows(
        summit_prominence(dem_df, tile_size=tile_size),
        brute_force.summit_prominence(duck),
    )


def test_drape_uses_bilinear_interpolation(spark):
    dem_df = create_df(
        spark,
        DEM,
        [
            (0, 0, 0.0),
            (1, 0, 10.0),
            (0, 1, 20.0),
            (1, 1, 70.0),
            (2, 0, 5.0),
            (2, 1, -1.0),
        ],
    )
    points_df = create_df(
        spark,
        "x double, y double",
        [(100.0, 200.0), (105.0, 205.0), (110.0, 200.0), (1e30, 0.0)],
    )
    draped_df = drape(
        points_df, dem_df, Grid(cell_size=10, origin_x=100, origin_y=200, no_data=-1)
    ).orderBy("x")
    assert [row["elevation_m"] for row in rows_of(draped_df)] == [0, 25, None, None]


@pytest.mark.parametrize("sheet_posts", [7, 500])
def test_percentile_rank_error_is_within_half_a_percent(spark, data, duck, sheet_posts):
    elevations_by_sheet = defaultdict(list)
    for post in sorted(
        run_reference_sql(duck, "valid_post_rows"), key=lambda post: post["elevation"]
    ):
        elevations_by_sheet[
            post["grid_col"] // sheet_posts, post["grid_row"] // sheet_posts
        ].append(post["elevation"])
    rows = rows_of(
        sheet_percentiles(TableFolder(spark, data).read(DEM), sheet_posts=sheet_posts)
    )
    assert sorted(((r["sheet_x"], r["sheet_y"]), r["pct"]) for r in rows) == sorted(
        product(elevations_by_sheet, PERCENTILES)
    )
    for row in rows:
        elevations = elevations_by_sheet[row["sheet_x"], row["sheet_y"]]
        n_below = bisect_left(elevations, row["elevation"])
        n_at_or_below = bisect_right(elevations, row["elevation"])
        assert row["n_posts"] == len(elevations) and n_below < n_at_or_below
        assert n_below <= (row["pct"] + 0.5) / 100 * len(elevations) + 1
        assert n_at_or_below >= (row["pct"] - 0.5) / 100 * len(elevations) - 1


def test_import_samples_parses_srtm_tiles(spark, tmp_path, target):
    (tiles_dir := tmp_path / "tiles").mkdir()
    (tiles_dir / "N49E019.hgt").write_bytes(
        struct.pack(">9h", 1, 2, 3, 4, -32768, 6, 7, 2499, -9)
    )
    (tiles_dir / "s01w002.SRTMGL1.hgt").write_bytes(struct.pack(">4h", 10, 20, 30, 40))
    samples = {
        row["elevation"]: tuple(row.values())[:3]
        for row in rows_of(jobs.import_samples(str(tiles_dir), target))
    }
    assert len(samples) == 13 and samples[30] == ("S01W002", -2, -1)
    assert [samples[z][1:] for z in (1, -32768, 2499, -9)] == [
        (19, 50),
        (19.5, 49.5),
        (19.5, 49),
        (20, 49),
    ]

    # Simulate a truncated download.
    (tiles_dir / "N50E019.hgt").write_bytes(bytes(11))
    with pytest.raises(PySparkException, match="Not an SRTM tile.*N50E019"):
        jobs.import_samples(str(tiles_dir), target)


def test_grid_layout_is_preserved_across_jobs(spark, tmp_path, target):
    # This position projects to x=500000, y=459309.2.
    source = TableFolder(
        spark,
        append_input_file(
            tmp_path, SAMPLES, [("a", 19.0, 52.0, z) for z in (10, 21, -1, None)]
        ),
    )
    jobs.prepare_grid(source, target, cell_size=40.0, no_data=-1)
    assert (
        jobs.read_grid_layout(target) == Grid(40, 20, 20, None)
        and target.properties(DEM.name)["srid"] == 2180
    )

    crop_target = TableFolder(spark, str(tmp_path / "cropped"))
    assert rows_of(
        jobs.crop_grid(target, crop_target, Box(499_930, 459_300, 500_020, 459_300))
    ) == [
        {
            "grid_col": 12500,
            "grid_row": 11482,
            "col_offset": 2,
            "row_offset": 0,
            "elevation": 15.5,
        }
    ]
    assert crop_target.properties(DEM.name)["offset_origin"] == [499_940, 459_300]


@pytest.mark.parametrize("cell_size", [10.0, 200.0])
def test_resampled_grid_has_gaps_only_around_voids(spark, tmp_path, target, cell_size):
    rng = random.Random(4)
    elevations = {
        offset: rng.randrange(-50, 900) for offset in product(range(-6, 7), repeat=2)
    }
    elevations |= {(2, 2): None, (-3, 1): -32768}
    samples = [
        ("a", 24 + east / 1200, 50 + north / 1200, elevation)
        for (east, north), elevation in elevations.items()
    ]
    overlapping_samples = [
        ("b", 24.0, 50 + north / 1200, 100) for north in range(-6, 7)
    ]
    source_path = append_input_file(
        tmp_path, SAMPLES, [*samples, *samples[:9], *overlapping_samples]
    )

    resampled_df = jobs.resample_grid(
        TableFolder(spark, source_path), target, cell_size
    )
    assert_same_rows(
        resampled_df,
        brute_force.resample_dem(open_tables(source_path), cell_size, (3.0, 3.0)),
    )
    # A 3-arc-second cell is 59.8 by 92.8 m at this latitude, and each void invalidates four cells.
    assert resampled_df.count() == pytest.approx(
        (12 * 12 - 8) * 59.8 * 92.8 / cell_size**2, rel=0.01, abs=5
    )
    assert jobs.read_grid_layout(target) == Grid(cell_size, no_data=None)


def test_resampling_infers_sample_spacing_and_keeps_previous_grid_on_failure(
    spark, tmp_path, target
):
    # Samples are three arc seconds apart and offset from whole degrees by half a step.
    samples = [
        ("a", 19 + (east + 0.5) / 1200, 52 + (north + 0.5) / 1200, 70)
        for east, north in product(range(11), repeat=2)
    ]
    n_posts = queries.resample_dem(
        spark, append_input_file(tmp_path, SAMPLES, samples), target.path
    ).count()
    assert n_posts == pytest.approx(100 * 57.2 * 92.7 / 25**2, rel=0.05)
    with pytest.raises(ValueError, match="not evenly spaced in lon"):
        queries.resample_dem(
            spark,
            append_input_file(tmp_path, SAMPLES, [("b", 19.0025, samples[0][2], 70)]),
            target.path,
        )
    assert target.read(DEM).count() == n_posts


def test_walking_times_report_length_without_elevation_data(spark):
    dem_df = create_df(
        spark, DEM, [(col, row, 5.0 * col) for col, row in product(range(4), range(2))]
    )
    tracks_df = create_df(
        spark, LINES, [{"osm_id": 1, "way": make_line((0, 10), (100, 10), (400, 10))}]
    )
    # The first 100 m have a 10% grade. The remaining 300 m are outside the grid and treated as flat.
    flat_minutes = 3 * math.exp(3.5 * 0.05)
    minutes = {
        "forward_min": math.exp(3.5 * 0.15) + flat_minutes,
        "backward_min": math.exp(3.5 * 0.05) + flat_minutes,
    }
    expected = {
        "osm_id": 1,
        "length_m": 400.0,
        "unknown_m": 300.0,
        "max_grade": 0.1,
        **minutes,
    }
    assert_same_rows(compute_walking_times(tracks_df, dem_df), [expected])
