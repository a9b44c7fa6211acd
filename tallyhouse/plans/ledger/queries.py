"""The ledger marts and reports, computed from a folder of extracts. The default month is January 2018."""

from __future__ import annotations

from datetime import date, datetime, time, timezone
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal
from tallyhouse.period import Period
from tallyhouse.plans.ledger import analysis, controls, jobs
from tallyhouse.plans.ledger.form_101 import (
    build_form_from_detail,
    compute_restatement,
    roll_up_form,
    find_unexplained_changes,
)
from tallyhouse.plans.ledger.marts import (
    BALANCE_COLUMNS,
    account_turnover,
    build_account_days_from_reported,
)
from tallyhouse.plans.loading.detail import RawDetail, store_detail
from tallyhouse.plans.loading.postings import get_operating_days, filter_valid_postings
from tallyhouse.plans.loading.specs import POSTINGS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.extracts import read_extract
from tallyhouse.sources.warehouse import Warehouse

DECEMBER = Period.month_of(date(2017, 12, 1))
JANUARY = Period.month_of(date(2018, 1, 1))
FEBRUARY = Period.month_of(date(2018, 2, 1))
WINTER = Period(DECEMBER.first, FEBRUARY.last)
FIRST_WEEK_OF_FEBRUARY = Period(FEBRUARY.first, date(2018, 2, 7))
MID_JANUARY = Period(date(2018, 1, 10), date(2018, 1, 25))
FIRST_RUN_AT = datetime(2018, 1, 21, tzinfo=timezone.utc)


def month_end_close(
    spark: SparkSession, data_dir: str, report_date: date = FEBRUARY.first
) -> DataFrame:
    """Store the detail layer, close the month before ``report_date`` and return the control totals."""
    warehouse = Warehouse.temporary(spark)
    month = Period.month_before(report_date)
    store_detail(warehouse, RawDetail.of_folder(spark, data_dir), month)
    return jobs.close_month(spark, warehouse.folder, month, report_date)


def daily_turnover(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Store and return the mart of credit and debit turnover per account and day."""
    return jobs.fill_turnover(
        Warehouse.temporary(spark), RawDetail.of_folder(spark, data_dir), period
    ).read()


def daily_balance(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Store and return the mart of closing balances per account and day, including the day before ``period``."""
    mart = jobs.get_balance_mart(Warehouse.temporary(spark))
    mart.replace(
        _build_account_days(spark, data_dir, period).select(*BALANCE_COLUMNS),
        period.with_eve().days(),
    )
    return mart.read()


def form_101(
    spark: SparkSession, data_dir: str, report_date: date = FEBRUARY.first
) -> DataFrame:
    """Store and return Form 101 for the month before ``report_date``."""
    return form_101_backfill(spark, data_dir, Period.month_before(report_date))


def form_101_backfill(
    spark: SparkSession, data_dir: str, months: Period = WINTER
) -> DataFrame:
    """Store and return Form 101 for ``months``, rolling forward the balances reported before the first month."""
    return jobs.backfill_form_101(
        Warehouse.temporary(spark), RawDetail.of_folder(spark, data_dir), months
    ).read()


def period_reload(
    spark: SparkSession,
    data_dir: str,
    reload_period: Period = MID_JANUARY,
    first_run_at: datetime = FIRST_RUN_AT,
) -> DataFrame:
    """Build a month's turnover mart as of ``first_run_at``, then reload ``reload_period`` from all postings."""
    warehouse = Warehouse.temporary(spark)
    detail = RawDetail.of_folder(spark, data_dir)
    jobs.fill_turnover(
        warehouse,
        detail.booked_before(first_run_at),
        Period.month_of(reload_period.first),
    )
    return jobs.fill_turnover(warehouse, detail, reload_period).read()


def balance_roll_forward(
    spark: SparkSession, data_dir: str, period: Period = FIRST_WEEK_OF_FEBRUARY
) -> DataFrame:
    """Seed the balance mart with the day before ``period``, then roll it forward one day at a time."""
    warehouse = Warehouse.temporary(spark)
    detail = RawDetail.of_folder(spark, data_dir)

    def store_opening_balances() -> None:
        month_to_date = Period(Period.month_of(period.eve).first, period.eve)
        opening_balances = build_account_days_from_reported(
            detail, month_to_date
        ).filter(f"on_date = {literal(period.eve)}")
        jobs.get_balance_mart(warehouse).replace(
            opening_balances.select(*BALANCE_COLUMNS), [period.eve]
        )

    run_concurrently(
        spark,
        [store_opening_balances, partial(store_detail, warehouse, detail, period)],
    )
    return jobs.roll_forward(spark, warehouse.folder, period)


def trial_balance_rollup(
    spark: SparkSession, data_dir: str, month: Period = JANUARY
) -> DataFrame:
    """Return Form 101 subtotals by first-order account, section and chapter, plus grand totals."""
    detail = RawDetail.of_folder(spark, data_dir)
    return roll_up_form(build_form_from_detail(detail, month), detail.chart, month)


def form_101_unexplained_changes(
    spark: SparkSession, data_dir: str, month: Period = JANUARY
) -> DataFrame:
    """Find Form 101 lines whose closing balance differs from opening balance plus turnover."""
    return find_unexplained_changes(
        build_form_from_detail(RawDetail.of_folder(spark, data_dir), month)
    )


def form_101_restatement(
    spark: SparkSession, data_dir: str, report_date: date = FEBRUARY.first
) -> DataFrame:
    """Compare Form 101 as of ``report_date`` with the form restated for late-arriving postings and deliveries."""
    detail = RawDetail.of_folder(spark, data_dir)
    month = Period.month_before(report_date)
    as_of_detail = detail.booked_before(
        datetime.combine(report_date, time.min, timezone.utc)
    ).delivered_by(report_date)
    return compute_restatement(
        build_form_from_detail(as_of_detail, month),
        build_form_from_detail(detail, month),
    )


def ledger_correspondence(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Return the turnover for each pair of debited and credited ledger accounts."""
    detail = RawDetail.of_folder(spark, data_dir)
    return analysis.aggregate_ledger_correspondence(
        detail.postings(period), detail.accounts, period
    )


def currency_position(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Return the bank's net position per day and currency."""
    return analysis.compute_net_positions(_build_account_days(spark, data_dir, period))


def currency_revaluation(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Return the FX gain or loss per foreign-currency account."""
    return analysis.compute_fx_revaluation(
        _build_account_days(spark, data_dir, period), period
    )


def average_daily_balance(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Return each account's average, minimum and maximum daily balance and its count of negative-balance days."""
    return analysis.compute_balance_statistics(
        _build_account_days(spark, data_dir, period), period
    )


def top_accounts_by_ledger(
    spark: SparkSession, data_dir: str, period: Period = JANUARY, places: int = 10
) -> DataFrame:
    """Return the top accounts by turnover within each ledger account."""
    detail = RawDetail.of_folder(spark, data_dir)
    return analysis.get_top_accounts(
        account_turnover(detail, period), detail.accounts, period, places
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, day: date = FEBRUARY.last, idle_days: int = 60
) -> DataFrame:
    """Find open accounts that have had no postings for ``idle_days``."""
    postings = filter_valid_postings(read_extract(spark, data_dir, POSTINGS.table))
    return analysis.find_dormant_accounts(
        postings, RawDetail.of_folder(spark, data_dir).accounts, day, idle_days
    )


def reported_balance_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = DECEMBER
) -> DataFrame:
    """Find accounts whose reported closing balance does not reconcile with the opening balance and postings."""
    return controls.reconcile_reported_balances(
        RawDetail.of_folder(spark, data_dir), period
    )


def unbalanced_postings(
    spark: SparkSession, data_dir: str, tolerance: Decimal = Decimal("1.00")
) -> DataFrame:
    """Find postings that violate double entry because their legs differ in home currency."""
    # Operating days are bounded by the calendar, so collecting is safe. Rates are exploded over these days only.
    operating_days = sorted(
        {
            day
            for (day,) in get_operating_days(
                read_extract(spark, data_dir, POSTINGS.table)
            ).collect()
        }
    )
    return controls.find_unbalanced_postings(
        RawDetail.of_folder(spark, data_dir), operating_days, tolerance
    )


def missing_rate_days(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Find days and currencies for which open accounts lack a usable exchange rate."""
    return controls.find_missing_rates(RawDetail.of_folder(spark, data_dir), period)


def turnover_outside_validity(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Find turnover on unknown, unopened or closed accounts, which is excluded from the balances and Form 101."""
    return controls.find_turnover_outside_validity(
        RawDetail.of_folder(spark, data_dir), period
    )


def account_classification_conflicts(
    spark: SparkSession, data_dir: str, day: date = JANUARY.last
) -> DataFrame:
    """Find accounts whose ledger account, type or currency conflicts with the chart of accounts or currency table."""
    return controls.find_classification_conflicts(
        RawDetail.of_folder(spark, data_dir), day
    )


def _build_account_days(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    return build_account_days_from_reported(
        RawDetail.of_folder(spark, data_dir), period
    )
