"""Tests for repairing balance breaks and cleaning the client mart."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.plans.balances import jobs
from tallyhouse.plans.balances.breaks import (
    Trust,
    find_days_with_breaks,
    list_breaks,
    repair_breaks,
    repair_preserving_movements,
)
from tallyhouse.plans.clients.jobs import CLIENT_MART, clean_client_mart
from tallyhouse.plans.loans.specs import CURRENCY_NAMES
from tallyhouse.sources.extracts import read_extract, store_extract
from tests.support import bag, make_df, jan, stopped_before_publishing, to_tuples

# Days 2 and 3 have opening balance breaks. Day 5 follows a date gap, and day 6 has a null opening balance.
BALANCES_BY_DAY = {
    1: (0, 100),
    2: (90, 120),
    3: (125, 130),
    5: (999, 140),
    6: (None, 150),
}
BALANCE_AMOUNTS = st.sampled_from([None, 1, 2, 3, 4])


def make_balances_df(spark, balances_by_day):
    return make_df(
        spark,
        "rd_account_balance",
        [(1, jan(day), *amounts) for day, amounts in balances_by_day.items()],
    )


@pytest.mark.parametrize(
    ("trust", "correct", "repaired"),
    [
        (Trust.CLOSING_SUM, [100, 120], {2: (100, 120), 3: (120, 130)}),
        (Trust.OPENING_SUM, [90, 125], {1: (0, 90), 2: (90, 125)}),
    ],
)
def test_breaks_are_listed_and_repaired_using_trusted_side(
    spark, trust, correct, repaired
):
    assert bag(
        list_breaks(make_balances_df(spark, BALANCES_BY_DAY), trust).select(
            "correct_sum"
        )
    ) == bag(zip(correct))
    assert bag(repair_breaks(make_balances_df(spark, BALANCES_BY_DAY), trust)) == bag(
        make_balances_df(spark, BALANCES_BY_DAY | repaired)
    )


def test_days_with_breaks_match_distinct_days_from_list_breaks(spark, awkward_dir):
    balances_df = read_extract(spark, awkward_dir, "rd_account_balance")
    key_columns = ["account_rk", "prev_date", "cur_date"]
    breaks_df = list_breaks(balances_df, Trust.CLOSING_SUM)
    assert bag(find_days_with_breaks(balances_df).select(key_columns)) == bag(
        breaks_df.select(key_columns).distinct()
    )


def test_cascading_repair_preserves_daily_movements(spark):
    repaired_rows = sorted(
        to_tuples(
            repair_preserving_movements(make_balances_df(spark, BALANCES_BY_DAY)).drop(
                "account_rk"
            )
        )
    )
    assert repaired_rows == [
        (jan(1), 0, 100, 0),
        (jan(2), 100, 130, 10),
        (jan(3), 130, 135, 5),
        (jan(5), 999, 140, 0),
    ]


@given(
    st.lists(
        st.tuples(
            st.integers(1, 2),
            st.integers(1, 8).map(jan),
            BALANCE_AMOUNTS,
            BALANCE_AMOUNTS,
        ),
        min_size=12,
        max_size=30,
    )
)
def test_combined_repair_passes_match_sequential_passes_and_leave_no_breaks(
    spark, rows
):
    balances_df = make_df(spark, "rd_account_balance", rows)
    repaired_rows = to_tuples(repair_breaks(balances_df, *jobs.ALL_REPAIR_PASSES))
    assert bag(repaired_rows) == bag(
        repair_breaks(repair_breaks(balances_df, Trust.CLOSING_SUM), Trust.OPENING_SUM)
    )
    assert (
        list_breaks(
            make_df(spark, "rd_account_balance", repaired_rows), Trust.CLOSING_SUM
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "table", [jobs.BACKUP_TABLE, jobs.BALANCES_TABLE, jobs.MART_TABLE]
)
def test_interrupted_repair_job_can_be_retried_and_rolled_back_without_data_loss(
    spark, warehouse, table
):
    warehouse.table(jobs.BALANCES_TABLE).replace(
        make_balances_df(spark, BALANCES_BY_DAY)
    )
    warehouse.table(jobs.ACCOUNTS_TABLE).replace(
        make_df(spark, "rd_account", [(1, "643", 7), (2, "000", 7)])
    )
    currency_names_df = make_df(
        spark, "currency_cd string, currency_name string", [("643", "RUB")]
    )
    warehouse.table(CURRENCY_NAMES.name).replace(currency_names_df)

    with stopped_before_publishing(table):
        jobs.repair_balances_and_mart(spark, warehouse.folder)
    mart_rows = to_tuples(jobs.repair_balances_and_mart(spark, warehouse.folder))
    assert len(mart_rows) == 6 and {
        (1, "RUB", 7, jan(2), 100, 120),
        (2, "-1", 7, None, None, None),
    } <= set(mart_rows)
    assert warehouse.table(jobs.BREAKS_TABLE).read().count() == 2

    assert bag(jobs.restore_balances(warehouse).read()) == bag(
        make_balances_df(spark, BALANCES_BY_DAY)
    )
    assert not warehouse.table(jobs.BACKUP_TABLE).exists()


def test_client_mart_cleanup_is_atomic_and_idempotent(spark, warehouse, awkward_dir):
    mart = store_extract(warehouse, awkward_dir, "dm_client", CLIENT_MART)
    original_rows = bag(mart.read())
    with stopped_before_publishing(CLIENT_MART):
        clean_client_mart(spark, warehouse.folder)
    assert bag(mart.read()) == original_rows
    assert (
        bag(clean_client_mart(spark, warehouse.folder))
        == bag(clean_client_mart(spark, warehouse.folder))
        < original_rows
    )
