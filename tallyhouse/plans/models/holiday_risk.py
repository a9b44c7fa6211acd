"""Predict whether a loan is granted a payment holiday and whether a holiday ends early.

Both models are logistic regressions on a few features that are known in advance. They train on the deal
versions that start before a cutoff date and score those that start on or after it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tallyhouse.functions.sql import literal, aliased_columns
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.loans.specs import DEALS
from tallyhouse.sources.scratch import materialize

# Categorical features are hashed, so unseen values need no handling and no vocabulary is collected.
NUM_HASHED_FEATURES = 4096
# A standard normal prior on the weights: it regularizes small samples and has little effect on large ones.
PRIOR_PRECISION = 1.0

_LOG_AMOUNT = "if(deal_sum > 0, ln(deal_sum), NULL)"
_PLANNED_DAYS = "datediff(loan_holiday_finish_date, loan_holiday_start_date)"


def predict_take_up(deals: DataFrame, holidays: DataFrame, cutoff: date) -> DataFrame:
    """Return the holiday ``probability`` and actual ``label`` for each deal version from ``cutoff`` on."""
    granted = holidays.select(*DEALS.key).distinct().selectExpr("*", "true AS granted")
    examples = deals.join(granted, list(DEALS.key), "left").selectExpr(
        "*", "granted IS NOT NULL AS label"
    )
    return _fit_and_score(
        examples, DEALS.key, ["deal_type_cd"], {"log_amount": _LOG_AMOUNT}, cutoff
    )


def predict_early_finish(
    deals: DataFrame, holidays: DataFrame, cutoff: date
) -> DataFrame:
    """Return the early-finish ``probability`` and actual ``label`` for each holiday from ``cutoff`` on."""
    labeled_holidays = holidays.filter("loan_holiday_finish_flg IS NOT NULL").distinct()
    deal_terms = deals.select(*DEALS.key, "deal_type_cd", "deal_sum")
    examples = join_lookup(
        labeled_holidays, deal_terms, DEALS.key, "inner"
    ).withColumnRenamed("loan_holiday_finish_flg", "label")
    output_columns = [*DEALS.key, "loan_holiday_type_cd", "loan_holiday_start_date"]
    numeric_features = {
        "log_amount": _LOG_AMOUNT,
        "planned_days": f"if({_PLANNED_DAYS} >= 0, {_PLANNED_DAYS}, NULL)",
    }
    return _fit_and_score(
        examples,
        output_columns,
        ["deal_type_cd", "loan_holiday_type_cd"],
        numeric_features,
        cutoff,
    )


def _fit_and_score(
    examples: DataFrame,
    output_columns: Sequence[str],
    categorical_features: Sequence[str],
    numeric_features: Mapping[str, str],
    cutoff: date,
) -> DataFrame:
    passthrough_columns = dict.fromkeys([*output_columns, *categorical_features])
    examples = materialize(
        examples.select(
            *passthrough_columns, "label", *aliased_columns(**numeric_features)
        ),
        "examples",
    )
    is_training = f"effective_from_date < {literal(cutoff)}"
    stat_exprs = {
        f"{stat}_{name}": f"{stat}({name})"
        for name in numeric_features
        for stat in ("avg", "stddev")
    }
    train_stats = (
        examples.filter(is_training)
        .agg(
            *aliased_columns(size="count(*)", positives="count_if(label)", **stat_exprs)
        )
        .first()
    )
    if train_stats.positives in (0, train_stats.size):
        smoothed_rate = (train_stats.positives + 1) / (train_stats.size + 2)
        return examples.filter(f"NOT {is_training}").select(
            *output_columns, "label", *aliased_columns(probability=f"{smoothed_rate}D")
        )

    scaled_features = {
        name: _standardize(
            name, train_stats[f"avg_{name}"], train_stats[f"stddev_{name}"]
        )
        for name in numeric_features
    }
    standardized = examples.select(
        *passthrough_columns, "label", *aliased_columns(**scaled_features)
    )
    hasher = FeatureHasher(
        inputCols=[*categorical_features, *numeric_features],
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    featurized = hasher.transform(standardized).selectExpr(
        "*", "double(label) AS target"
    )
    regression = LogisticRegression(
        labelCol="target",
        regParam=PRIOR_PRECISION / train_stats.size,
        standardization=False,
        tol=1e-3,
    )
    scored = regression.fit(featurized.filter(is_training)).transform(
        featurized.filter(f"NOT {is_training}")
    )
    return scored.select(
        *output_columns, "label", vector_to_array("probability")[1].alias("probability")
    )


def _standardize(column: str, mean: float | None, stddev: float | None) -> str:
    """Build a z-score expression from the training statistics, imputing nulls with the mean."""
    return (
        f"coalesce(({column} - double({mean})) / double({stddev}), 0)"
        if stddev
        else "0D"
    )
