"""Jobs that write the ledger marts. Each overwrites only the days it computes, so it is safe to rerun."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.accounting import total
from tallyhouse.functions.sql import literal, aliased_columns
from tallyhouse.operators.joins import union_all
from tallyhouse.period import Period
from tallyhouse.plans.ledger.dimensions import Dimensions
from tallyhouse.plans.ledger.form_101 import (
    get_required_balance_dates,
    build_form_from_detail,
    build_form_from_marts,
)
from tallyhouse.plans.ledger.marts import (
    BALANCE_COLUMNS,
    account_days,
    account_turnover,
    compute_next_day_balances,
)
from tallyhouse.plans.loading.detail import DetailLayer, StoredDetail
from tallyhouse.session import run_concurrently
from tallyhouse.sources.audit import AuditLog
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.spec import Partitioning

TURNOVER_MART = "dm.dm_account_turnover_f"
BALANCE_MART = "dm.dm_account_balance_f"
FORM_101 = "dm.dm_f101_round_f"


class MissingDaysError(RuntimeError):
    """Raised when a step requires days of a mart that have not been computed."""


class ClosedMonthError(RuntimeError):
    """Raised when a step would change the balances behind a stored Form 101 without rebuilding the form."""


class Opening(Enum):
    """The source of a period's opening balances."""

    REPORTED = "reported"
    """Balances reported by the source for the day before the period. They are also stored for that day."""

    CARRIED = "carried"
    """The mart's balances for the day before the period. Missing accounts start from 0, as in the nightly job."""


def get_turnover_mart(warehouse: Warehouse) -> Table:
    return warehouse.table(TURNOVER_MART, Partitioning.by_day("on_date"))


def get_balance_mart(warehouse: Warehouse) -> Table:
    return warehouse.table(BALANCE_MART, Partitioning.by_day("on_date"))


def get_form_table(warehouse: Warehouse) -> Table:
    return warehouse.table(FORM_101, Partitioning.by_month("to_date"))


def close_month(
    spark: SparkSession,
    warehouse_dir: str,
    period: Period,
    report_date: date,
    run_id: str | None = None,
    opening: Opening | None = None,
) -> DataFrame:
    """Write turnover and balances for ``period``, then Form 101 for the month before ``report_date``.

    Returns the marts' control totals. Pass the ``run_id`` of an interrupted run to skip its completed
    steps; otherwise they are rerun idempotently. Never writes to any other closed month.
    See :func:`fill_balances` for ``opening``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    detail = StoredDetail(warehouse)
    audit_log = AuditLog(warehouse, "close_month", run_id)
    report_month = Period.month_before(report_date)
    _require_open_months(
        warehouse, [month for month in period.months() if month != report_month]
    )
    dimensions = Dimensions.of(detail, period.with_eve())
    materialized_dimensions = Dimensions(
        *run_concurrently(
            spark, (partial(materialize, df, "dimension") for df in dimensions)
        )
    )
    steps = (
        (
            "fill_account_turnover_f",
            partial(fill_turnover, dimensions=materialized_dimensions),
            period,
        ),
        (
            "fill_account_balance_f",
            partial(fill_balances, opening=opening, dimensions=materialized_dimensions),
            period,
        ),
        ("fill_form_101", fill_form_101, report_month),
    )
    for step_name, run_step, step_period in steps:
        if not audit_log.has_finished(step_name, step_period.last):
            with audit_log.step(step_name, step_period.last):
                run_step(warehouse, detail, step_period)
    return compute_control_totals(warehouse, period.with_eve())


def fill_turnover(
    warehouse: Warehouse,
    detail: DetailLayer,
    period: Period,
    dimensions: Dimensions | None = None,
) -> Table:
    """Compute and store the turnover for ``period``, as an initial load or after late-arriving postings."""
    mart = get_turnover_mart(warehouse)
    mart.replace(account_turnover(detail, period, dimensions), period.days())
    return mart


def fill_balances(
    warehouse: Warehouse,
    detail: DetailLayer,
    period: Period,
    opening: Opening | None = None,
    dimensions: Dimensions | None = None,
) -> Table:
    """Recompute the balances for ``period`` from the stored turnover.

    By default, opening balances are carried forward if the mart holds the two days before ``period``.
    Otherwise the reported balances are used. The reported data itself does not affect this choice.
    """
    balance_mart = get_balance_mart(warehouse)
    turnover_mart = get_turnover_mart(warehouse)
    previous_day = Period.day(period.eve)
    _require_computed_days(turnover_mart, period.days())
    opening = opening or (
        Opening.REPORTED
        if balance_mart.missing_days(previous_day.with_eve().days())
        else Opening.CARRIED
    )
    if opening is Opening.REPORTED:
        _require_open_months(warehouse, previous_day.months())
        opening_balances = detail.balances(previous_day.days())
        write_period = period.with_eve()
    else:
        _require_computed_days(balance_mart, previous_day.days())
        opening_balances = balance_mart.read(previous_day.days())
        write_period = period
    balances = account_days(
        dimensions or Dimensions.of(detail, write_period),
        opening_balances,
        turnover_mart.read(period.days()),
    )
    balance_mart.replace(
        balances.filter(write_period.covers("on_date")).select(*BALANCE_COLUMNS),
        write_period.days(),
    )
    return balance_mart


def fill_form_101(warehouse: Warehouse, detail: DetailLayer, months: Period) -> Table:
    """Recompute Form 101 for whole calendar ``months``. Both marts must cover every day of those months."""
    balance_mart = get_balance_mart(warehouse)
    turnover_mart = get_turnover_mart(warehouse)
    form_table = get_form_table(warehouse)
    _require_computed_days(turnover_mart, months.days())
    _require_computed_days(balance_mart, months.with_eve().days())
    lines = build_form_from_marts(
        detail,
        balance_mart.read(get_required_balance_dates(months)),
        turnover_mart.read(months.days()),
        months,
    )
    form_table.replace(lines, months.days())
    return form_table


def backfill_form_101(
    warehouse: Warehouse, detail: DetailLayer, months: Period
) -> Table:
    """Recompute Form 101 for whole calendar ``months`` without storing their daily marts."""
    form_table = get_form_table(warehouse)
    form_table.replace(build_form_from_detail(detail, months), months.days())
    return form_table


def roll_forward_day(spark: SparkSession, warehouse_dir: str, day: date) -> None:
    """Run the nightly job: apply the postings of ``day`` to the previous day's balances and store the result."""
    warehouse = Warehouse(spark, warehouse_dir)
    previous_day = Period.day(day).eve
    mart = get_balance_mart(warehouse)
    _require_computed_days(mart, [previous_day])
    _require_open_months(warehouse, [Period.month_of(day)])
    mart.replace(
        compute_next_day_balances(
            StoredDetail(warehouse), mart.read([previous_day]), day
        ),
        [day],
    )


def roll_forward(spark: SparkSession, warehouse_dir: str, period: Period) -> DataFrame:
    """Run :func:`roll_forward_day` from the first missing day onward and return the whole period's balances."""
    mart = get_balance_mart(Warehouse(spark, warehouse_dir))
    if missing_days := mart.missing_days(period.days()):
        for day in Period(missing_days[0], period.last).days():
            roll_forward_day(spark, warehouse_dir, day)
    return mart.read(period.days())


def compute_control_totals(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return row counts and home-currency totals per mart and day. The form's total equals the month-end balances."""
    marts = (
        ("turnover", get_turnover_mart(warehouse), "on_date", "debet_amount_rub"),
        ("balance", get_balance_mart(warehouse), "on_date", "balance_out_rub"),
        ("form_101", get_form_table(warehouse), "to_date", "balance_out_total"),
    )
    amounts = union_all(
        table.read(period.days()).select(
            *aliased_columns(
                mart=literal(name), on_date=date_column, amount=amount_column
            )
        )
        for name, table, date_column, amount_column in marts
    )
    return amounts.groupBy("mart", "on_date").agg(
        *aliased_columns(row_count="count(*)", total_rub=total("amount"))
    )


def _require_open_months(warehouse: Warehouse, months: Iterable[Period]) -> None:
    """Raise if any month is closed, meaning that both its form and its month-end balances are stored."""
    for month in months:
        if not any(
            table.missing_days([month.last])
            for table in (get_form_table(warehouse), get_balance_mart(warehouse))
        ):
            raise ClosedMonthError(
                f"{month.first:%Y-%m} is closed; only closing it again may change its balances"
            )


def _require_computed_days(mart: Table, days: Iterable[date]) -> None:
    if missing_days := mart.missing_days(days):
        raise MissingDaysError(
            f"{mart.name} lacks {len(missing_days)} of the days needed, the first being {missing_days[0]}"
        )
