"""Entry points that train and apply the models on a directory of extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.period import Period
from tallyhouse.plans.loading.detail import RawDetail
from tallyhouse.plans.loans.refill import Refill
from tallyhouse.plans.loans.specs import DEALS
from tallyhouse.plans.models.anomalies import rank_within_day, score_postings
from tallyhouse.plans.models.forecast import count_daily_debits, forecast_counts
from tallyhouse.plans.models.holiday_risk import predict_early_finish, predict_take_up
from tallyhouse.plans.models.segments import segment_accounts
from tallyhouse.sources.extracts import read_extract

TRAINING_CUTOFF = date(2023, 9, 1)
DEFAULT_FORECAST_HORIZON = Period(date(2018, 2, 15), date(2018, 2, 28))


def holiday_early_finish_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that the borrower ends a holiday early, for holidays from ``cutoff`` on."""
    return predict_early_finish(*_read_deals_and_holidays(spark, data_dir), cutoff)


def holiday_take_up_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a payment holiday for each deal version from ``cutoff`` on."""
    return predict_take_up(*_read_deals_and_holidays(spark, data_dir), cutoff)


def account_segments(
    spark: SparkSession, data_dir: str, segments: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster accounts into behavioural segments by posting frequency and volume."""
    return segment_accounts(
        RawDetail.of_folder(spark, data_dir).postings(), segments, seed
    )


def ledger_activity_forecast(
    spark: SparkSession, data_dir: str, horizon: Period = DEFAULT_FORECAST_HORIZON
) -> DataFrame:
    """Return forecast and actual daily posting counts per ledger account."""
    detail = RawDetail.of_folder(spark, data_dir)
    return forecast_counts(
        count_daily_debits(detail.postings(), detail.accounts, horizon.last), horizon
    )


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every posting with its anomaly score, main reason and rank within its operating day."""
    detail = RawDetail.of_folder(spark, data_dir)
    return rank_within_day(score_postings(detail.postings(), detail.accounts))


def _read_deals_and_holidays(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return Refill.of_extract(spark, data_dir, DEALS).merged(), read_extract(
        spark, data_dir, "rd_loan_holiday"
    )
