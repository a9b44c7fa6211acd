"""Cluster accounts into behavioural segments by posting frequency and volume."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.accounting import total
from tallyhouse.functions.sql import aliased_columns
from tallyhouse.operators.skew import repartition_for_aggregation
from tallyhouse.plans.loading.postings import explode_posting_legs
from tallyhouse.sources.scratch import materialize

ACTIVITY_FEATURES = {
    "credits": "count_if(side = 'credit')",
    "debits": "count_if(side = 'debet')",
    "credit_volume": total("abs(amount)", where="side = 'credit'"),
    "debet_volume": total("abs(amount)", where="side = 'debet'"),
    "active_days": "count(DISTINCT oper_date)",
}


def segment_accounts(postings: DataFrame, segments: int, seed: int) -> DataFrame:
    """Return each account's activity features and its k-means ``segment``.

    The features span many orders of magnitude, so they are log-transformed and scaled to unit
    variance before clustering.
    """
    legs = repartition_for_aggregation(
        explode_posting_legs(postings, "oper_date"), "account_rk"
    )
    activity = materialize(
        legs.groupBy("account_rk").agg(*aliased_columns(**ACTIVITY_FEATURES)),
        "activity",
    )
    stddevs = activity.agg(
        *aliased_columns(
            **{
                feature: f"stddev_pop(log1p({feature}))"
                for feature in ACTIVITY_FEATURES
            }
        )
    ).first()
    scaled_features = [
        f"log1p({feature}) / double({stddevs[feature]})"
        for feature in ACTIVITY_FEATURES
        if stddevs[feature]
    ]
    if not scaled_features:
        return activity.selectExpr("*", "0 AS segment")
    featurized = activity.select("*", _build_feature_array(scaled_features))
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    k_means = KMeans(
        k=segments,
        seed=seed,
        solver="row",
        tol=0.02,
        featuresCol="point",
        predictionCol="segment",
    )
    return k_means.fit(featurized).transform(featurized).drop("point")


def _build_feature_array(feature_exprs: Iterable[str]) -> Column:
    # The features are never null, but KMeans requires an array type with non-nullable elements.
    return F.expr(
        f"array({', '.join(f'coalesce({expr}, 0D)' for expr in feature_exprs)}) AS point"
    )
