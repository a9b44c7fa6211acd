"""Tests that evaluate the models against holdout data, simple baselines and synthetic cases."""

from collections import Counter
from datetime import date, timedelta
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from tallyhouse.plans.loading.detail import RawDetail
from tallyhouse.plans.loading.postings import clean_postings
from tallyhouse.plans.loading.specs import POSTINGS
from tallyhouse.plans.loading.sql import CLEAN_POSTINGS
from tallyhouse.plans.loans.refill import Refill
from tallyhouse.plans.loans.specs import DEALS
from tallyhouse.plans.models import anomalies, queries, sql
from tallyhouse.plans.models.anomalies import rank_within_day, score_postings
from tallyhouse.plans.models.forecast import forecast_counts
from tallyhouse.plans.models.holiday_risk import predict_early_finish
from tallyhouse.plans.models.segments import segment_accounts
from tallyhouse.sources.extracts import read_extract
from tests.support import (
    assert_matches_sql,
    jan_timestamp,
    bag,
    make_df,
    get_physical_plan,
    run_sql,
    session_settings,
    to_tuples,
)

HOLDOUT_FILTER = f"effective_from_date >= DATE '{queries.TRAINING_CUTOFF}'"
HORIZON = queries.DEFAULT_FORECAST_HORIZON


@pytest.fixture(params=["medium_dir", "large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("model", "examples"),
    [
        (queries.holiday_take_up_model, sql.TAKE_UP_EXAMPLES),
        (queries.holiday_early_finish_model, sql.EARLY_FINISH_EXAMPLES),
    ],
    ids=["take_up", "early_finish"],
)
def test_holiday_models_score_all_holdout_examples_and_beat_base_rate(
    spark, data_dir, model, examples
):
    scored_df = model(spark, data_dir)
    assert_matches_sql(
        scored_df.drop("probability"),
        f"FROM ({examples}) WHERE {HOLDOUT_FILTER}",
        data_dir,
    )
    predictions = to_tuples(scored_df.select("label", "probability"))
    assert all(0 <= probability <= 1 for _, probability in predictions)
    if len(predictions) >= 150:
        ((base_rate,),) = to_tuples(
            run_sql(
                f"SELECT avg(label::INT) FROM ({examples}) WHERE NOT {HOLDOUT_FILTER}",
                data_dir,
            )
        )
        brier_ratio = sum((label - p) ** 2 for label, p in predictions) / sum(
            (label - base_rate) ** 2 for label, _ in predictions
        )
        assert brier_ratio < (0.92 if len(predictions) >= 2000 else 1)


def test_take_up_score_varies_with_deal_amount(spark, medium_dir):
    deals_df = (
        Refill.of_extract(spark, medium_dir, DEALS).merged().filter("deal_sum > 0")
    )
    scored_df = queries.holiday_take_up_model(spark, medium_dir).join(
        deals_df, list(DEALS.key)
    )
    amounts, probabilities = zip(
        *to_tuples(scored_df.select("deal_sum", "probability"))
    )
    assert len(set(probabilities)) >= len(set(amounts))


def test_early_finish_scores_have_no_leakage_from_actual_finish_date_or_holdout_labels(
    spark, medium_dir
):
    deals_df = Refill.of_extract(spark, medium_dir, DEALS).merged()
    holidays_df = read_extract(spark, medium_dir, "rd_loan_holiday")
    perturbed_df = holidays_df.selectExpr(
        "* EXCEPT (loan_holiday_finish_flg, loan_holiday_fact_finish_date)",
        f"loan_holiday_finish_flg <> ({HOLDOUT_FILTER}) AS loan_holiday_finish_flg",
        "loan_holiday_fact_finish_date + 999 AS loan_holiday_fact_finish_date",
    )
    original_scores, perturbed_scores = (
        sorted(
            row.probability
            for row in predict_early_finish(
                deals_df, df, queries.TRAINING_CUTOFF
            ).collect()
        )
        for df in (holidays_df, perturbed_df)
    )
    assert original_scores == pytest.approx(perturbed_scores, abs=1e-6)


def test_segments_explain_most_variance_between_accounts(spark, data_dir):
    segmented_df = queries.account_segments(spark, data_dir)
    assert_matches_sql(segmented_df.drop("segment"), sql.ACCOUNT_ACTIVITY, data_dir)
    if rows := to_tuples(segmented_df):
        features, labels = np.log1p(
            np.array([row[1:6] for row in rows], dtype=float)
        ), np.array([row[6] for row in rows])
        features /= features.std(axis=0)
        within_cluster_variance = sum(
            features[labels == label].var(axis=0).sum() * (labels == label).mean()
            for label in set(labels)
        )
        assert (
            set(labels) <= set(range(8))
            and within_cluster_variance <= 0.4 * features.var(axis=0).sum()
        )


def test_segmentation_handles_fewer_accounts_than_segments(spark):
    postings_df = clean_postings(
        make_df(
            spark, "ft_posting_f", [("09-01-2018", 1, 2, 5, None, jan_timestamp(9))]
        )
    )
    assert bag(
        segment_accounts(postings_df, segments=8, seed=0).select("segment")
    ) == bag([(0,), (1,)])


def test_forecast_covers_all_known_ledger_accounts_and_beats_daily_mean(
    spark, data_dir
):
    counts = {
        (ledger, day): postings
        for ledger, day, postings in to_tuples(
            run_sql(sql.DAILY_DEBIT_COUNTS, data_dir)
        )
    }
    historical_totals = Counter()
    for (ledger, day), postings in counts.items():
        if day < HORIZON.first:
            historical_totals[ledger] += postings
    rows = to_tuples(queries.ledger_activity_forecast(spark, data_dir))
    expected = [
        (ledger, day, counts.get((ledger, day), 0))
        for ledger in historical_totals
        for day in HORIZON.days()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(0 <= forecast < np.inf for *_, forecast in rows)
    if sum(actual for _, _, actual, _ in rows) >= 5000:
        history_days = (HORIZON.first - date(2017, 12, 1)).days
        baseline_error = sum(
            abs(actual - historical_totals[ledger] / history_days)
            for ledger, _, actual, _ in rows
        )
        assert (
            sum(abs(actual - forecast) for _, _, actual, forecast in rows)
            <= 0.85 * baseline_error
        )


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_data(spark):
    def get_typical_count(day):
        return 10 if day.weekday() < 5 else 2

    training_dates = [HORIZON.first - timedelta(days=offset) for offset in range(1, 29)]
    outliers = {training_dates[0]: 1, training_dates[1]: 500}
    counts = [
        ("30101", day, outliers.get(day, get_typical_count(day)))
        for day in training_dates
    ] + [("30101", HORIZON.first, 9999)]
    forecast_df = forecast_counts(
        make_df(spark, "ledger_account string, on_date date, postings bigint", counts),
        HORIZON,
    )
    expected = {day: get_typical_count(day) for day in HORIZON.days()}
    assert dict(to_tuples(forecast_df.select("on_date", "forecast"))) == pytest.approx(
        expected
    )


def test_forecast_treats_days_without_postings_as_zero(spark):
    training_dates = [HORIZON.first - timedelta(days=offset) for offset in range(1, 29)]
    last_sunday = next(day for day in training_dates if day.weekday() == 6)
    counts = [
        ("30101", day, 10)
        for day in training_dates
        if day.weekday() < 6 or day == last_sunday
    ]
    forecast_df = forecast_counts(
        make_df(spark, "ledger_account string, on_date date, postings bigint", counts),
        HORIZON,
    )
    expected = {day: 10 * (day.weekday() < 6) for day in HORIZON.days()}
    assert dict(to_tuples(forecast_df.select("on_date", "forecast"))) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_every_posting_is_scored_and_ranked_within_day(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scored_df = queries.posting_anomaly_scores(spark, data_dir)
    assert_matches_sql(scored_df.select(*POSTINGS.columns), CLEAN_POSTINGS, data_dir)
    reference_rank_expr = (
        "rank() OVER (PARTITION BY oper_date ORDER BY anomaly_score DESC)"
    )
    for score, rank, expected in to_tuples(
        scored_df.selectExpr("anomaly_score", "day_rank", reference_rank_expr)
    ):
        assert 0 <= score < np.inf and rank == expected


def test_scoring_and_ranking_reuse_one_postings_shuffle_per_side(spark, awkward_dir):
    detail = RawDetail.of_folder(spark, awkward_dir)
    # Only the list of high-volume accounts, which is empty here, is small enough to broadcast.
    broadcast_thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "600",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, broadcast_thresholds):
        scored_df = score_postings(detail.postings(), detail.accounts)
        with patch.object(
            anomalies,
            "materialize",
            side_effect=AssertionError("scored in a pass of its own"),
        ):
            ranked_df = rank_within_day(scored_df)
        assert ranked_df.collect()
    plan_lines = (
        get_physical_plan(ranked_df).partition("== Initial Plan ==")[0].splitlines()
    )
    assert (
        len([line for line in plan_lines if "FileScan" in line and "booked_at" in line])
        == 1
    )
    assert (
        len(
            [
                line
                for line in plan_lines
                if "SortMergeJoin [coalesce(credit_account_rk" in line
            ]
        )
        == 1
    )


@pytest.mark.parametrize("per_list", [2, 256])
def test_counterparty_score_flags_only_pairs_seen_once_regardless_of_list_size(
    spark, per_list
):
    rng = Random(0)
    pairs = [
        (rng.randrange(40), rng.choice([1, 1, 1, 2, rng.randrange(40)]))
        for _ in range(200)
    ]
    rows = [
        ("09-01-2018", *pair, amount, amount, jan_timestamp(9))
        for amount, pair in enumerate(pairs)
    ]
    with patch.object(anomalies, "REGULARS_PER_LIST", per_list):
        scored_df = score_postings(
            clean_postings(make_df(spark, "ft_posting_f", rows)),
            make_df(spark, "md_account_d", []),
        )
    flags_df = scored_df.selectExpr(
        "credit_account_rk", "debet_account_rk", "counterparty_score > 0"
    )
    assert bag(flags_df) == bag((*pair, pairs.count(pair) == 1) for pair in pairs)


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    rng = Random(0)

    def make_posting(payer=1, amount=None, hour=None):
        amount = amount or rng.randrange(80, 125)
        return (
            "09-01-2018",
            2,
            payer,
            amount,
            amount,
            jan_timestamp(9, hour or rng.randrange(10, 15), rng.randrange(60)),
        )

    injected_anomalies = {
        "amount": make_posting(amount=900_000),
        "timing": make_posting(amount=100, hour=1),
        "counterparty": make_posting(payer=3, amount=100, hour=12),
    }
    postings_df = clean_postings(
        make_df(
            spark,
            "ft_posting_f",
            [*(make_posting() for _ in range(400)), *injected_anomalies.values()],
        )
    )
    top_df = rank_within_day(
        score_postings(postings_df, make_df(spark, "md_account_d", []))
    ).filter("day_rank <= 3")
    assert {
        reason: tuple(row)
        for reason, *row in to_tuples(
            top_df.select("main_reason", *POSTINGS.columns[1:])
        )
    } == {reason: row[1:] for reason, row in injected_anomalies.items()}
