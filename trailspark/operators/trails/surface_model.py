"""Paved/unpaved classification of ways, used to impute missing surface tags.

The model is a logistic regression on a way's other tags. These have low cardinality, so training runs on
feature combinations weighted by way count, and its cost is nearly independent of the size of the map.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, pmod, when, xxhash64

from trailspark.parallel import run_concurrently
from trailspark.staging import stage_table

PAVED = ("asphalt", "paved", "concrete", "paving_stones")
UNPAVED = ("ground", "gravel", "dirt", "grass", "unpaved", "sand")
FEATURES = ("highway", "tracktype", "smoothness")
FOLDS = 5

_HASH_BUCKETS = 4093
_NO_FOLD = -1


def label_ways(lines: DataFrame) -> DataFrame:
    """Return one row per highway with its `FEATURES` and, if the surface is known, a `label` and `fold`."""
    surface = F.min("surface")
    label = when(surface.isin(*PAVED), True).when(surface.isin(*UNPAVED), False)
    fold = when(isnull("label"), _NO_FOLD).otherwise(pmod(xxhash64("osm_id"), FOLDS))
    return (
        lines.filter("osm_id > 0 AND highway IS NOT NULL")
        .groupBy("osm_id")
        .agg(*(F.min(name).alias(name) for name in FEATURES), label.alias("label"))
        .withColumn("fold", fold)
    )


def score(model: PipelineModel, ways: DataFrame) -> DataFrame:
    """Score the output of `label_ways`, returning `osm_id`, `label` and the probability `p_paved`."""
    return model.transform(ways).select(
        "osm_id", "label", vector_to_array("probability")[1].alias("p_paved")
    )


@dataclass(frozen=True)
class SurfaceModels:
    """The final model trained on all labelled ways, plus one cross-validation model per held-out fold."""

    final: PipelineModel
    without_fold: tuple[PipelineModel, ...]

    def score_unseen(self, ways: DataFrame) -> DataFrame:
        """Return out-of-fold predictions for the training `ways`. Unlabelled ways use the final model."""
        models = {_NO_FOLD: self.final, **dict(enumerate(self.without_fold))}
        predictions = (
            score(model, ways.filter(col("fold") == fold))
            for fold, model in models.items()
        )
        return reduce(DataFrame.unionByName, predictions)


def train(ways: DataFrame) -> SurfaceModels:
    """Fit the final and cross-validation models on the output of `label_ways`."""
    spark = ways.sparkSession
    counts = ways.filter("label IS NOT NULL").groupBy(
        *FEATURES, "fold", expr("double(label) AS paved")
    )
    # A pseudocount of 0.5 per class keeps the fit finite when there are no labels or only one class.
    prior = spark.range(2, numPartitions=1).selectExpr(
        "double(id) AS paved", "0.5D AS weight", f"{FOLDS} AS fold"
    )
    counts = counts.agg(count("*").alias("weight")).unionByName(
        prior, allowMissingColumns=True
    )
    counts = stage_table(counts.hint("rebalance"), "surface_counts")
    total_weight = counts.agg(F.sum("weight")).first()[0]

    def fit_model(held_out_fold: int) -> PipelineModel:
        hasher = FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=_HASH_BUCKETS
        )
        # The L2 penalty is a prior of variance 4 on each coefficient. It matters only for rare tag values.
        regression = LogisticRegression(
            labelCol="paved",
            weightCol="weight",
            regParam=0.25 / total_weight,
            standardization=False,
            tol=1e-4,
        )
        return Pipeline(stages=[hasher, regression]).fit(
            counts.filter(col("fold") != held_out_fold)
        )

    final_model, *fold_models = run_concurrently(
        spark, *(partial(fit_model, fold) for fold in range(_NO_FOLD, FOLDS))
    )
    return SurfaceModels(final_model, tuple(fold_models))


def compute_held_out_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the count, mean squared error and accuracy of labelled ways from `score_unseen`."""
    return predictions.filter("label IS NOT NULL").selectExpr(
        "count(*) AS n_ways",
        "avg(pow(p_paved - double(label), 2)) AS mean_squared_error",
        "avg(double((p_paved >= 0.5) = label)) AS accuracy",
    )
