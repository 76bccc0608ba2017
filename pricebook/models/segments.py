"""Cluster ship-tos into segments by the volume and type of their quotes."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.functions.sql import equals, comma_separated
from pricebook.rules import DEFAULT_RULES, Rules
from pricebook.runtime import checkpoint, run_in_parallel

_FEATURE_EXPRS = ("ln(row_count)", "ln(quote_count)", "fixed_share", "parent_share")

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def segment_ship_tos(
    quotes: DataFrame, num_segments: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each quoted ship-to with four quote metrics and a k-means ``segment`` from the standardized features."""
    metrics = quotes.groupBy("st").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT quote_number, quote_type) AS quote_count"),
        F.expr("count(fixed_price) / count(*) AS fixed_share"),
        F.expr(
            f"count_if({equals('quote_type', rules.parent_quote_type)}) / count(*) AS parent_share"
        ),
    )
    profiles = checkpoint(metrics)
    if profiles.isEmpty():
        return profiles.selectExpr("*", "0 AS segment")
    training = profiles.withColumn("features", _standardize_features(profiles))
    # Only the row solver handles fewer distinct points than clusters.
    params = {
        "k": num_segments,
        "solver": "row",
        "maxIter": 60,
        "tol": 1e-2,
        "predictionCol": "segment",
    }
    estimators = [KMeans(seed=seed, **params) for seed in _SEEDS]
    models = run_in_parallel(
        quotes.sparkSession,
        *[partial(estimator.fit, training) for estimator in estimators],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(training)
        .drop("features")
    )


def _standardize_features(profiles: DataFrame) -> Column:
    """Build a feature vector scaled to zero mean and unit variance. Constant features become 0."""
    stats = profiles.selectExpr(
        *[
            f"struct(avg({expr}), IF(min({expr}) < max({expr}), stddev_pop({expr}), 0))"
            for expr in _FEATURE_EXPRS
        ]
    ).first()
    z_scores = (
        f"({expr} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for expr, (mean, stddev) in zip(_FEATURE_EXPRS, stats)
    )
    return array_to_vector(F.expr(f"array({comma_separated(z_scores)})"))
