"""Cluster routes into difficulty classes by length and steepness using k-means.

K-means is sensitive to initialisation, and each restart on the full table costs dozens of passes. Restarts
therefore run on a histogram of the two features, whose size is independent of the number of routes. The
best result is then refined on all routes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asinh, avg, count, expr, floor, lit

from trailspark.operators.joins import join_lookup
from trailspark.operators.terrain.grid import MAP_GRID, Grid
from trailspark.operators.trails.extraction import tracks_full
from trailspark.operators.trails.routes import (
    get_distinct_members,
    get_trail_routes,
    compute_way_extents,
)
from trailspark.operators.trails.surroundings import compute_climbs

_FEATURES = {"log_length": "ln(length_m)", "climb": "climb_per_km"}
_KMEANS_RESTARTS = 40
_CONVERGENCE_TOLERANCE = 0.01

# Bins have equal width in the asinh of a standardised feature. That value is below 23 for any
# 64-bit row count, so there are at most 736 bins per feature, and about 70 in practice.
_BINS_PER_UNIT = 16


def compute_route_effort(
    lines: DataFrame, rels: DataFrame, dem: DataFrame, grid: Grid = MAP_GRID
) -> DataFrame:
    """Compute `length_m` and ascent plus descent in metres per km for each trail route of non-zero length."""
    climbs = compute_climbs(tracks_full(lines, rels), dem, grid).selectExpr(
        "osm_id", "ascent_m + descent_m AS climb_m"
    )
    ways = (
        compute_way_extents(lines).join(climbs, "osm_id", "left").fillna(0, ["climb_m"])
    )
    return (
        join_lookup(
            get_distinct_members(get_trail_routes(lines, rels)),
            ways.select("osm_id", "length_m", "climb_m"),
            "osm_id",
        )
        .groupBy("rel_id")
        .agg(F.sum("length_m").alias("length_m"), F.sum("climb_m").alias("climb_m"))
        .filter("length_m > 0")
        .selectExpr("rel_id", "length_m", "climb_m / (length_m / 1000) AS climb_per_km")
    )


@dataclass(frozen=True)
class DifficultyClasses:
    """K-means model holding the feature scaling parameters and the class centres in standardised units."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]
    centres: tuple[tuple[float, ...], ...] = ()

    def scaled(self) -> dict[str, Column]:
        return {
            name: (expr(feature_sql) - mean) / stddev if stddev else lit(0.0)
            for (name, feature_sql), mean, stddev in zip(
                _FEATURES.items(), self.means, self.deviations
            )
        }

    def classify(self, routes: DataFrame) -> DataFrame:
        """Add the scaled features, nearest `class_id` and `distance` to its centre to `compute_route_effort` rows."""
        distance_structs = ", ".join(
            f"struct(hypot(log_length - {length!r}D, climb - {climb!r}D) AS distance, {class_id} AS class_id)"
            for class_id, (length, climb) in enumerate(self.centres or [(0.0, 0.0)])
        )
        return routes.withColumns(self.scaled()).selectExpr(
            "*", f"inline(array(array_min(array({distance_structs}))))"
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with one row per class and feature."""
        rows = [
            {
                "class_id": class_id,
                "feature": name,
                "mean": mean,
                "deviation": stddev,
                "centre": value,
            }
            for class_id, centre in enumerate(self.centres)
            for name, mean, stddev, value in zip(
                _FEATURES, self.means, self.deviations, centre
            )
        ]
        float_fields = dict.fromkeys(("mean", "deviation", "centre"), pa.float64())
        schema = pa.schema(
            {"class_id": pa.int32(), "feature": pa.string(), **float_fields}
        )
        return spark.createDataFrame(pa.Table.from_pylist(rows, schema))

    @classmethod
    def from_table(cls, table: DataFrame) -> DifficultyClasses:
        rows = {(row.class_id, row.feature): row for row in table.collect()}
        class_rows = [
            [rows[class_id, name] for name in _FEATURES]
            for class_id in range(len(rows) // len(_FEATURES))
        ]
        return cls(
            tuple(row.mean for row in class_rows[0]),
            tuple(row.deviation for row in class_rows[0]),
            tuple(
                tuple(row.centre for row in feature_rows) for feature_rows in class_rows
            ),
        )


def fit_difficulty_classes(routes: DataFrame, n_classes: int = 4) -> DifficultyClasses:
    """Fit difficulty classes to `compute_route_effort` rows, numbered by ascending mean length.

    Returns fewer than `n_classes` only if there are fewer distinct routes. `routes` is scanned several times.
    """
    stddev_exprs = (
        f"if(min({f}) < max({f}), stddev_pop({f}), 0D)" for f in _FEATURES.values()
    )
    feature_stats = routes.selectExpr(
        *(f"coalesce(avg({f}), 0D)" for f in _FEATURES.values()), *stddev_exprs
    ).first()
    means = tuple(feature_stats[:2])
    stddevs = tuple(feature_stats[2:])
    histogram = (
        routes.withColumns(DifficultyClasses(means, stddevs).scaled())
        .groupBy(
            *(
                floor(asinh(name) * _BINS_PER_UNIT).alias(f"{name}_bin")
                for name in _FEATURES
            )
        )
        .agg(
            *(avg(name).alias(name) for name in _FEATURES), count("*").alias("n_routes")
        )
        .select(*_FEATURES, "n_routes")
    )
    bins = np.array(sorted(histogram.collect()))
    if not len(bins):
        return DifficultyClasses(means, stddevs)
    centres = _find_initial_centres(
        bins[:, :2], bins[:, 2], min(n_classes, len(bins))
    ).tolist()

    # Each iteration either converges or reduces the sum of squared distances, so the loop terminates.
    while True:
        prev_centres = centres
        clusters = (
            DifficultyClasses(means, stddevs, prev_centres)
            .classify(routes)
            .withColumn("features", array(*_FEATURES))
            .groupBy("class_id")
            .agg(
                array(*map(avg, _FEATURES)).alias("centre"),
                avg("length_m").alias("length_m"),
                expr(
                    "if(min(features) < max(features), max(struct(distance, features)), NULL) AS farthest"
                ),
            )
            .collect()
        )
        clusters.sort(key=lambda row: (row.length_m, row.centre))
        centres = [row.centre for row in clusters]
        # Reinitialise an empty cluster at the route farthest from its assigned centre.
        farthest_points = [row.farthest for row in clusters if row.farthest]
        if len(centres) < n_classes and farthest_points:
            centres.append(max(farthest_points).features)
        elif all(
            np.allclose(
                row.centre,
                prev_centres[row.class_id],
                rtol=0,
                atol=_CONVERGENCE_TOLERANCE,
            )
            for row in clusters
        ):
            break
    return DifficultyClasses(
        means, stddevs, tuple(tuple(prev_centres[row.class_id]) for row in clusters)
    )


def _find_initial_centres(
    points: np.ndarray, weights: np.ndarray, n_classes: int
) -> np.ndarray:
    """Run weighted k-means++ with multiple restarts and return the centres with the lowest inertia."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> tuple[float, np.ndarray]:
        centres = rng.choice(points, 1, p=weights / weights.sum())
        while len(centres) < n_classes:
            sampling_weights = weights * squared_distances(centres).min(axis=1)
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
        while True:
            assignments = weights[:, None] * (
                squared_distances(centres).argmin(axis=1)[:, None]
                == np.arange(n_classes)
            )
            totals = assignments.sum(axis=0)[:, None]
            prev_centres = centres
            centres = np.divide(
                assignments.T @ points, totals, out=centres.copy(), where=totals > 0
            )
            if np.allclose(prev_centres, centres):
                break
        return weights @ squared_distances(centres).min(axis=1), centres

    return min(
        (run_kmeans() for _ in range(_KMEANS_RESTARTS)), key=lambda result: result[0]
    )[1]
