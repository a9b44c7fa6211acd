"""Scalability tests: skewed keys are spread across tasks, and physical plans contain no unscalable operators."""

from collections import Counter
from random import Random
from unittest.mock import patch

import pytest

from tallyhouse.operators.dedup import deduplicate_by_key, count_by_key
from tallyhouse.operators.joins import join_one_to_many, join_lookup
from tallyhouse.operators.merge import get_rejected_rows
from tallyhouse.operators.skew import (
    repartition_for_aggregation,
    find_hot_keys,
    join_many_to_many,
    repeat_rows,
    running_total,
)
from tallyhouse.plans.balances import queries as balances
from tallyhouse.plans.balances.breaks import Trust, list_breaks
from tallyhouse.plans.ledger import queries as ledger
from tallyhouse.plans.ledger.dimensions import Dimensions
from tallyhouse.plans.ledger.marts import aggregate_daily_postings
from tallyhouse.plans.loading.deliveries import conform_deliveries, validate_deliveries
from tallyhouse.plans.loading.detail import RawDetail
from tallyhouse.plans.loading.postings import clean_postings
from tallyhouse.plans.loading.specs import BALANCES
from tallyhouse.plans.loans import queries as loans
from tallyhouse.plans.models import segments
from tallyhouse.plans.postings import queries as postings
from tallyhouse.plans.postings.sql import ACCOUNT_STATEMENT
from tallyhouse.plans.postings.statement import build_statement_lines
from tallyhouse.plans.quality import queries as quality
from tallyhouse.sources.extracts import read_extract
from tests.awkward import ACCOUNTS
from tests.support import (
    assert_matches_sql,
    bag,
    make_df,
    jan,
    get_physical_plan,
    session_settings,
    to_tuples,
)

# Simulate large inputs: disable automatic broadcast joins and lower the skewed partition threshold to a few kilobytes.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df, keys_df: join_lookup(df, keys_df, ["key"]),
        lambda df, keys_df: join_lookup(df, keys_df, ["key"], "left_semi"),
        lambda df, keys_df: join_one_to_many(keys_df, df, ["key"]),
    ],
    ids=["lookup", "semi", "details"],
)
def test_skew_join_applies_when_other_side_is_aggregated(spark, lopsided, join):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        joined_df = join(lopsided, count_by_key(lopsided, ["key"]))
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_daily_posting_aggregation_uses_skew_join_for_hot_account(
    spark, lopsided, sample_dir
):
    account_exprs = ("key AS credit_account_rk", "key AS debet_account_rk")
    amount_exprs = (
        "payload % 10000 AS credit_amount",
        "payload % 10000 AS debet_amount",
    )
    postings_df = lopsided.selectExpr(
        "DATE '2018-01-09' AS oper_date", *account_exprs, *amount_exprs
    )
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        totals_df = aggregate_daily_postings(
            postings_df,
            pool_by=Dimensions.of(
                RawDetail.of_folder(spark, sample_dir), ledger.JANUARY
            ),
        )
        assert len(totals_df.collect()) == 20_001
        assert "SortMergeJoin(skew=true) [coalesce(account_rk" in get_physical_plan(
            totals_df
        )


def test_deduplication_applies_partial_group_limit_before_shuffle(lopsided):
    pre_shuffle_plan = get_physical_plan(deduplicate_by_key(lopsided, ["key"])).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


def test_find_hot_keys_applies_row_count_threshold(lopsided):
    assert find_hot_keys(lopsided, "key") == [0]
    assert find_hot_keys(lopsided, "key", at_least=10_001) == []


def test_repartition_for_aggregation_colocates_rows_and_splits_hot_key(spark, lopsided):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        repartitioned_df = repartition_for_aggregation(
            lopsided.selectExpr("key % 499 AS key", "payload"), "key"
        )
        key_partitions_df = (
            repartitioned_df.selectExpr("*", "spark_partition_id() AS task")
            .groupBy("key", "task")
            .max("payload")
        )
        partitions_per_key = Counter(key for key, *_ in to_tuples(key_partitions_df))
    assert (
        len(partitions_per_key) == 499
        and partitions_per_key[0] > 1
        and partitions_per_key.total() < 499 * 4
    )


def test_segmentation_aggregates_only_after_rebalance(spark):
    postings_df = make_df(spark, "ft_posting_f", [("2018-01-09", 1, 2, 5, 5, None)])
    with patch.object(
        segments, "materialize", wraps=segments.materialize
    ) as materialize_spy:
        assert (
            segments.segment_accounts(
                clean_postings(postings_df), segments=8, seed=0
            ).count()
            == 2
        )
    after_rebalance, _, before_rebalance = get_physical_plan(
        materialize_spy.call_args.args[0]
    ).rpartition("REBALANCE_PARTITIONS_BY_COL")
    assert "partial_sum" in after_rebalance and "partial_sum" not in before_rebalance


def test_repeat_rows_spreads_large_count_across_partitions(spark):
    repeated_df = repeat_rows(
        make_df(spark, "key int, n bigint", [(1, 1000), (2, 1), (None, 30)]),
        "n",
        piece=30,
    )
    assert bag(repeated_df.drop("n")) == bag(
        (k, i) for k, n in [(1, 1000), (2, 1), (None, 30)] for i in range(1, n + 1)
    )
    assert (
        repeated_df.filter("key = 1")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )


def test_list_breaks_spreads_hot_account_pairs_across_partitions(spark):
    balance_rows = [
        (1, jan(day), amount, amount) for day in (1, 2) for amount in range(800)
    ]
    balance_rows += [
        (account, jan(day), day, day) for account in range(2, 1602) for day in (1, 2)
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        breaks_df = list_breaks(
            make_df(spark, "rd_account_balance", balance_rows), Trust.CLOSING_SUM
        )
        rows = to_tuples(
            breaks_df.selectExpr(
                "spark_partition_id()",
                "account_rk",
                "int(correct_sum)",
                "int(account_in_sum)",
            )
        )
    hot_account_breaks = [
        (1, closing, opening)
        for closing in range(800)
        for opening in range(800)
        if closing != opening
    ]
    assert bag(row[1:] for row in rows) == bag(
        hot_account_breaks + [(account, 1, 2) for account in range(2, 1602)]
    )
    assert max(Counter(row[0] for row in rows).values()) < len(rows) / 3


def test_tiled_join_matches_inner_join(spark):
    rng = Random(0)
    rows = [
        (rng.choice([None, 1, 1, 2, *range(9)]), rng.choice([None, *range(6)]))
        for _ in range(120)
    ]
    left_df = make_df(spark, "key int, a int", rows[:70])
    right_df = make_df(spark, "key int, b int", rows[70:])
    tiled_df = repeat_rows(
        join_many_to_many(left_df, right_df, ["key"], tile_side=6), "pairs"
    )
    assert bag(tiled_df.select("key", "a", "b")) == bag(left_df.join(right_df, "key"))


def test_sliced_running_total_matches_naive_sum(spark):
    rng = Random(0)
    keys, times = [1, 1, 2, None], [None, *range(40)]
    rows = [
        (rng.choice(keys), rng.choice(times), rng.randrange(-9, 9)) for _ in range(400)
    ]

    def compute_expected_total(key, time):
        return sum(
            v
            for k, t, v in rows
            if k == key and (t is None or (time is not None and t <= time))
        )

    df = make_df(spark, "key int, time int, value int", rows)
    totals_df = running_total(
        df, "key", ["time"], "value", hot=[1], slice_by=["time div 7"]
    )
    assert bag(totals_df) == bag(
        (key, time, value, compute_expected_total(key, time))
        for key, time, value in rows
    )


def test_statements_with_hot_accounts_match_reference_sql(spark, awkward_dir):
    statement_df = build_statement_lines(
        clean_postings(read_extract(spark, awkward_dir, "ft_posting_f")), ACCOUNTS[::2]
    )
    assert_matches_sql(statement_df, ACCOUNT_STATEMENT, awkward_dir)


def test_get_rejected_rows_does_not_shuffle_large_delivery(spark, large_dir):
    deliveries_df = conform_deliveries(
        read_extract(spark, large_dir, BALANCES.table), BALANCES
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        plan = get_physical_plan(
            get_rejected_rows(
                deliveries_df, validate_deliveries(deliveries_df, BALANCES), BALANCES
            )
        )
    assert "hashpartitioning" not in plan


def test_period_filter_is_pushed_down_to_posting_scan(spark, sample_dir):
    january_df = clean_postings(
        read_extract(spark, sample_dir, "ft_posting_f"), ledger.JANUARY
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        assert "In(oper_date" in get_physical_plan(january_df).split("PushedFilters")[1]


@pytest.mark.parametrize(
    "query",
    [
        ledger.trial_balance_rollup,
        ledger.ledger_correspondence,
        ledger.top_accounts_by_ledger,
        ledger.unbalanced_postings,
        ledger.missing_rate_days,
        postings.account_statement,
        postings.funds_trace,
        postings.approx_active_accounts,
        loans.loan_holiday_preview,
        loans.deal_product_as_of,
        loans.loans_on_holiday_daily,
        loans.holiday_rule_violations,
        balances.breaks_trust_closing,
        balances.repair_cascading,
        balances.balance_mart_completeness,
        quality.orphan_references,
        quality.feed_column_profile,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_broadcast_cartesian_single_partition_and_python_operators(
    spark, sample_dir, query
):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        plan = get_physical_plan(query(spark, sample_dir))
    assert [
        operator
        for operator in ("Broadcast", "CartesianProduct", "SinglePartition", "Python")
        if operator in plan
    ] == []
