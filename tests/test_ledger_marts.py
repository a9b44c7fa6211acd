"""Tests for the month-end close, period reloads and nightly roll-forward, using a small hand-verifiable dataset."""

from datetime import date

import pytest

from tallyhouse import Period
from tallyhouse.functions.sql import aliased_columns
from tallyhouse.plans.ledger import jobs
from tallyhouse.plans.ledger.dimensions import Dimensions
from tallyhouse.plans.ledger.form_101 import build_form_from_detail
from tallyhouse.plans.ledger.marts import aggregate_daily_postings
from tallyhouse.plans.ledger.queries import FEBRUARY, JANUARY, WINTER
from tallyhouse.plans.ledger.sql import FORM_101_BACKFILL
from tallyhouse.plans.loading.detail import RawDetail, StoredDetail, store_detail
from tallyhouse.plans.loading.specs import BALANCES, POSTINGS
from tallyhouse.sources.audit import read_audit_log
from tests.support import (
    assert_matches_sql,
    jan_timestamp,
    bag,
    jan,
    get_physical_plan,
    stopped_before_publishing,
    to_tuples,
    write_extracts,
)

OPENED = date(2017, 1, 1)
NEVER = date(2050, 12, 31)

# Account 1 is active (asset), in local currency. Account 2 is passive (liability), in a foreign currency at rate 2.
LEDGER_TABLES = {
    "md_account_d": [
        (OPENED, NEVER, 1, "30101000", "А", 1, "643", OPENED),
        (OPENED, NEVER, 2, "40702000", "П", 2, "840", OPENED),
    ],
    "md_exchange_rate_d": [(OPENED, None, 2, 2, "840", OPENED)],
    "md_ledger_account_s": [
        ("А", None, 3, None, None, 301, None, 30101, None, "А", OPENED, None, OPENED)
    ],
    "ft_balance_f": [
        ("31.12.2017", 1, 1, 100, OPENED),
        ("31.12.2017", 2, 2, 50, OPENED),
    ],
    "ft_posting_f": [
        ("02-01-2018", 2, 1, 10, 20, jan_timestamp(2)),
        ("02-02-2018", 1, 2, 4, 2, jan_timestamp(31)),
    ],
}


@pytest.fixture
def detail(spark, warehouse, tmp_path):
    raw = RawDetail.of_folder(
        spark, write_extracts(tmp_path / "extracts", LEDGER_TABLES)
    )
    return store_detail(warehouse, raw, Period(JANUARY.first, FEBRUARY.last))


def close(warehouse, month, run_id=None):
    report_date = date.fromordinal(month.last.toordinal() + 1)
    return jobs.close_month(
        warehouse.spark, warehouse.folder, month, report_date, run_id
    )


def test_closes_consecutive_months_and_rerun_preserves_other_month(warehouse, detail):
    totals = bag(close(warehouse, JANUARY, "catch-up"))
    assert {
        ("turnover", jan(2), 2, 20),
        ("balance", jan(31), 2, 240),
        ("form_101", jan(31), 2, 240),
    } <= set(totals)
    expected_january = [
        (
            jan(1),
            jan(31),
            "А",
            "30101",
            "А",
            100,
            0,
            100,
            20,
            0,
            20,
            0,
            0,
            0,
            120,
            0,
            120,
        ),
        (
            jan(1),
            jan(31),
            None,
            "40702",
            "П",
            0,
            100,
            100,
            0,
            0,
            0,
            0,
            20,
            20,
            0,
            120,
            120,
        ),
    ]
    form_table = jobs.get_form_table(warehouse)
    assert bag(form_table.read()) == bag(expected_january)

    close(warehouse, FEBRUARY, "catch-up")
    assert bag(close(warehouse, JANUARY)) == totals
    february_df = form_table.read(FEBRUARY.days()).select(
        "ledger_account", "balance_in_total", "balance_out_total"
    )
    assert bag(february_df) == bag([("30101", 120, 116), ("40702", 120, 116)])
    assert bag(form_table.read()) == bag(
        build_form_from_detail(detail, Period(JANUARY.first, FEBRUARY.last))
    )


def test_late_month_end_balances_do_not_modify_closed_month(spark, warehouse, detail):
    totals = bag(close(warehouse, JANUARY))
    reported_table = warehouse.table(BALANCES.name)
    january_files = jobs.get_balance_mart(warehouse).read(JANUARY.days()).inputFiles()
    reported_table.append(
        reported_table.read()
        .filter("account_rk = 1")
        .selectExpr("on_date + 31 AS on_date", "* EXCEPT (on_date)")
    )
    assert ("form_101", FEBRUARY.last, 2, 232) in to_tuples(close(warehouse, FEBRUARY))
    for invalid_call in (
        lambda: jobs.close_month(
            spark,
            warehouse.folder,
            FEBRUARY,
            date(2018, 3, 1),
            opening=jobs.Opening.REPORTED,
        ),
        lambda: jobs.close_month(
            spark, warehouse.folder, Period(jan(20), FEBRUARY.last), date(2018, 3, 1)
        ),
        lambda: jobs.roll_forward_day(spark, warehouse.folder, jan(31)),
    ):
        with pytest.raises(jobs.ClosedMonthError, match="2018-01"):
            invalid_call()
    assert (
        jobs.get_balance_mart(warehouse).read(JANUARY.days()).inputFiles()
        == january_files
    )
    assert bag(jobs.compute_control_totals(warehouse, JANUARY.with_eve())) == totals


def test_form_from_stored_marts_matches_form_from_detail_layer(
    spark, warehouse, awkward_dir
):
    stored_detail = store_detail(
        warehouse, RawDetail.of_folder(spark, awkward_dir), JANUARY
    )
    close(warehouse, JANUARY)
    assert bag(jobs.get_form_table(warehouse).read()) == bag(
        build_form_from_detail(stored_detail, JANUARY)
    )


def test_interrupted_close_writes_no_form_and_resumes_from_failed_step(
    warehouse, detail
):
    with stopped_before_publishing(jobs.BALANCE_MART):
        close(warehouse, JANUARY, "night")
    assert not jobs.get_form_table(warehouse).exists()
    assert ("form_101", jan(31), 2, 240) in to_tuples(
        close(warehouse, JANUARY, "night")
    )
    start_counts_df = (
        read_audit_log(warehouse).filter("event = 'start'").groupBy("task_id").count()
    )
    assert dict(to_tuples(start_counts_df)) == {
        "fill_account_turnover_f": 1,
        "fill_account_balance_f": 2,
        "fill_form_101": 1,
    }


def test_form_requires_every_day_of_month(spark, warehouse, detail):
    with pytest.raises(jobs.MissingDaysError, match="2018-01-21"):
        jobs.close_month(
            spark, warehouse.folder, Period(jan(1), jan(20)), FEBRUARY.first
        )


def test_reload_clears_day_with_deleted_postings(warehouse, detail):
    mart = jobs.fill_turnover(warehouse, detail, Period(JANUARY.first, FEBRUARY.last))
    warehouse.table(POSTINGS.name).replace(detail.postings().limit(0))
    with stopped_before_publishing(jobs.TURNOVER_MART):
        jobs.fill_turnover(warehouse, StoredDetail(warehouse), Period.day(jan(2)))
    assert mart.read().count() == 4
    jobs.fill_turnover(warehouse, StoredDetail(warehouse), Period.day(jan(2)))
    assert bag(mart.read().select("on_date")) == bag([(date(2018, 2, 2),)] * 2)


def test_roll_forward_requires_previous_day_and_is_resumable_and_idempotent(
    spark, warehouse, detail
):
    first_day, second_day, third_day = days = FEBRUARY.days()[:3]
    mart = jobs.get_balance_mart(warehouse)
    close(warehouse, JANUARY)
    with pytest.raises(jobs.MissingDaysError, match="2018-02-01"):
        jobs.roll_forward_day(spark, warehouse.folder, second_day)

    jobs.roll_forward_day(spark, warehouse.folder, first_day)
    first_day_files = mart.read([first_day]).inputFiles()
    jobs.roll_forward(spark, warehouse.folder, Period(first_day, third_day))
    jobs.roll_forward_day(spark, warehouse.folder, second_day)
    assert mart.read([first_day]).inputFiles() == first_day_files
    liability_df = mart.read(days).filter("account_rk = 2").drop("account_rk")
    assert sorted(to_tuples(liability_df)) == [
        (first_day, 60, 120),
        (second_day, 58, 116),
        (third_day, 58, 116),
    ]


def test_preaggregates_only_unconverted_days_per_month_and_version_without_changing_form(
    spark, tmp_path
):
    # Account 3 becomes a liability, has a validity gap, then switches to a foreign currency. Account 4 has no dimension row.
    account_versions = [
        (OPENED, jan(9), 3, "30102000", "А", 1, "643", OPENED),
        (jan(10), jan(14), 3, "30102000", "П", 1, "643", OPENED),
        (jan(20), NEVER, 3, "30102000", "П", 2, "840", OPENED),
    ]
    days = [jan(2), jan(9), jan(10), jan(14), jan(15), jan(21), jan(31), FEBRUARY.last]
    payments = [
        (str(day), credit, credit + 1, "0.01", "0.03", jan_timestamp(2))
        for day in days
        for credit in (1, 2, 3)
    ]
    edge_cases = [
        (None, 1, 2, 5, 5, jan_timestamp(2)),
        ("02.01.2018", None, 2, 5, 5, jan_timestamp(2)),
        ("02.01.2018", 1, 1, None, -7, jan_timestamp(2)),
    ]
    rates = [
        (OPENED, jan(9), 2, 1, "840", OPENED),
        (jan(10), None, 2, "1.5", "840", OPENED),
    ]
    tables = {
        "md_account_d": LEDGER_TABLES["md_account_d"] + account_versions,
        "md_exchange_rate_d": rates,
    }
    data_dir = write_extracts(
        tmp_path, LEDGER_TABLES | tables | {"ft_posting_f": (payments + edge_cases) * 2}
    )
    detail = RawDetail.of_folder(spark, data_dir)

    totals_df = aggregate_daily_postings(
        detail.postings(WINTER), pool_by=Dimensions.of(detail, WINTER)
    )
    account_dates_df = totals_df.groupBy("account_rk").agg(
        *aliased_columns(days="sort_array(collect_list(on_date))")
    )
    assert dict(to_tuples(account_dates_df)) == {
        1: [jan(1), FEBRUARY.first],
        2: days,
        3: [jan(1), jan(10), *days[4:]],
        4: days,
    }
    assert_matches_sql(
        build_form_from_detail(detail, WINTER), FORM_101_BACKFILL, data_dir
    )


def test_skips_preaggregation_join_when_most_accounts_need_currency_conversion(detail):
    spans_df, rates_df = Dimensions.of(detail, JANUARY)
    totals_df = aggregate_daily_postings(
        detail.postings(JANUARY),
        pool_by=Dimensions(spans_df.filter("currency_rk = 2"), rates_df),
    )
    assert "Join" not in get_physical_plan(totals_df)
    assert bag(totals_df) == bag([(jan(2), 1, 0, 20), (jan(2), 2, 10, 0)])
