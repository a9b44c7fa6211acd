"""Tests for refilling the loan tables and rebuilding the loan mart."""

import pytest

from tallyhouse.operators.conform import conform
from tallyhouse.operators.store import get_quarantine_table
from tallyhouse.plans.loans import jobs
from tallyhouse.plans.loans.refill import Refill
from tallyhouse.plans.loans.specs import CURRENCY_NAMES, DEALS, HOLIDAYS_TABLE, PRODUCTS
from tests.feeds import write_loan_feeds
from tests.support import bag, make_df, jan, stopped_before_publishing

COMPARED_COLUMNS = ("deal_rk", "deal_name", "product_name", "effective_from_date")

# Deal 1 has a duplicate loan holiday row. Deal 2 has no holiday and starts later than its product.
EXPECTED_REFILLED_ROWS = [(1, "Заём, «новый»", "Ипотека", jan(1))] * 2 + [
    (2, "stored", None, None)
]


def deals(spark, *versions):
    rows = [
        (deal_rk, None, name, *[None] * 6, 7, None, effective_from, None, False)
        for deal_rk, name, effective_from in versions
    ]
    return make_df(spark, "rd_deal_info", rows).drop("from_feed")


@pytest.fixture
def refill(spark, warehouse, tmp_path):
    stored_df = deals(
        spark, (2, "stored", jan(5)), (2, "stored", jan(5)), (3, "undated", None)
    )
    warehouse.table(DEALS.name).replace(stored_df)
    warehouse.table(HOLIDAYS_TABLE).replace(
        make_df(
            spark, "rd_loan_holiday", [(1, "ILLNESS", *[None] * 5, jan(1), None)] * 2
        )
    )
    feeds_dir = str(write_loan_feeds(tmp_path / "feeds"))
    return lambda: bag(
        jobs.refill_loan_mart(spark, feeds_dir, warehouse.folder).select(
            *COMPARED_COLUMNS
        )
    )


def test_refill_rebuilds_mart_and_is_idempotent(warehouse, refill):
    def snapshot_tables():
        table_names = (
            DEALS.name,
            PRODUCTS.name,
            CURRENCY_NAMES.name,
            jobs.LOAN_MART,
            get_quarantine_table(warehouse, DEALS).name,
        )
        return [bag(warehouse.table(name).read()) for name in table_names]

    assert refill() == bag(EXPECTED_REFILLED_ROWS)
    rejected_df = (
        get_quarantine_table(warehouse, DEALS).read().select("origin", "reject_reason")
    )
    assert bag(rejected_df) == bag(
        [("stored", "missing:effective_from_date"), ("feed", "missing:deal_rk")]
    )
    assert bag(warehouse.table(CURRENCY_NAMES.name).read()) == bag(
        [("643", "Рубль", jan(1), None)]
    )
    first_snapshot = snapshot_tables()
    refill()
    assert snapshot_tables() == first_snapshot


@pytest.mark.parametrize("table", [DEALS.name, jobs.LOAN_MART])
def test_interrupted_refill_builds_no_mart_and_can_be_retried(warehouse, refill, table):
    with stopped_before_publishing(table):
        refill()
    assert not jobs.get_loan_mart(warehouse).exists()
    assert refill() == bag(EXPECTED_REFILLED_ROWS)
    assert get_quarantine_table(warehouse, DEALS).read().count() == 2


def test_partial_rebuild_rewrites_only_changed_partitions_and_matches_full_rebuild(
    spark, warehouse, refill
):
    refill()
    deals_table = warehouse.table(DEALS.name)
    mart = jobs.get_loan_mart(warehouse)
    deals_table.replace(
        deals_table.read()
        .filter("deal_rk = 1")
        .unionByName(deals(spark, (2, "moved", jan(9))))
    )
    unchanged_files = mart.read([jan(1)]).inputFiles()

    with stopped_before_publishing(jobs.LOAN_MART):
        jobs.rebuild_changed_periods(
            warehouse, jobs.compute_expected_mart_rows(warehouse)
        )
    report_df = jobs.rebuild_changed_periods(
        warehouse, jobs.compute_expected_mart_rows(warehouse)
    )
    assert bag(report_df) == bag(
        [(jan(1), 2, 2, 0, 0), (jan(5), 1, 0, 0, 1), (jan(9), 0, 1, 1, 0)]
    )
    assert mart.read([jan(1)]).inputFiles() == unchanged_files
    assert bag(mart.read()) == bag(jobs.compute_expected_mart_rows(warehouse))


def test_subsequent_refill_skips_partitions_absent_from_feed_unless_duplicate_keys_are_possible(
    warehouse, refill
):
    refill()
    deals_table = warehouse.table(DEALS.name)
    unchanged_files = deals_table.read([jan(5)]).inputFiles()
    refill()
    assert deals_table.read([jan(5)]).inputFiles() == unchanged_files
    deals_table.append(deals_table.read())
    assert refill() == bag(EXPECTED_REFILLED_ROWS)


def test_full_reload_drops_keys_missing_from_feed(spark, warehouse, refill):
    stored_df = warehouse.table(DEALS.name).read()
    feed_df = conform(deals(spark, (1, "fed", jan(1))), DEALS.types)
    assert stored_df.filter("deal_rk = 2").count() == 2
    assert bag(
        jobs.reload_from_feed(warehouse, Refill(DEALS, stored_df, feed_df))
        .read()
        .select("deal_rk")
    ) == bag([(1,)])
