"""Form 101, the monthly trial balance for the central bank.

Reports the opening balance, debit and credit turnover and closing balance per ledger account and
account type, all in home currency. Each measure is split into home-currency accounts (``_rub``),
foreign-currency accounts (``_val``) and their sum (``_total``). Accounts are reclassified each month
using their latest version valid in that month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.accounting import (
    cast_to_total,
    is_home_currency,
    movement,
    total,
)
from tallyhouse.functions.sql import literal, aliased_columns, explode_records, record
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.quality import with_labels
from tallyhouse.operators.versions import (
    SPAN_COLUMNS,
    join_as_of,
    build_timeline,
    explode_versions_by_month,
)
from tallyhouse.period import Period
from tallyhouse.plans.ledger.dimensions import LEDGER_ACCOUNT_EXPR
from tallyhouse.plans.ledger.marts import build_account_days_from_reported
from tallyhouse.plans.loading.detail import DetailLayer
from tallyhouse.plans.loading.specs import ACCOUNT_VALIDITY, CHART_VALIDITY

FORM_LINE_KEY = ("to_date", "ledger_account", "characteristic")
MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
CHART_LEVELS = ("chapter", "section_number", "ledger1_account")


def build_form_from_marts(
    detail: DetailLayer, balances: DataFrame, turnover: DataFrame, months: Period
) -> DataFrame:
    """Build Form 101 for whole calendar ``months`` from the daily balance and turnover marts."""
    versions = explode_versions_by_month(
        detail.accounts, ACCOUNT_VALIDITY, months
    ).withColumnRenamed("month_start", "on_date")
    entries = versions.unionByName(balances, allowMissingColumns=True).unionByName(
        turnover, allowMissingColumns=True
    )
    return _build_form_lines(_aggregate_account_months(entries), detail.chart, months)


def build_form_from_detail(detail: DetailLayer, months: Period) -> DataFrame:
    """Build Form 101 without stored marts, rolling forward the balances reported before ``months``."""
    month_boundaries = [
        day for month in months.months() for day in (month.first, month.last)
    ]
    entries = build_account_days_from_reported(
        detail, months, quiet_days=month_boundaries, pooled=True
    )
    return _build_form_lines(_aggregate_account_months(entries), detail.chart, months)


def roll_up_form(form: DataFrame, chart: DataFrame, month: Period) -> DataFrame:
    """Subtotal one month's form at each level of the chart of accounts, per account type.

    ``level`` distinguishes subtotal nulls from those of accounts that are unmapped in the chart.
    """
    enriched = _join_chart_of_accounts(
        form.drop("chapter"), chart, month, *CHART_LEVELS
    )
    grouping_sets = [
        ["characteristic", *CHART_LEVELS[:depth]]
        for depth in range(len(CHART_LEVELS) + 1)
    ]
    level_index = " + ".join(f"grouping({column})" for column in CHART_LEVELS)
    level_expr = f"array('ledger1', 'section', 'chapter', 'total')[{level_index}]"
    aggregations = aliased_columns(
        level=level_expr, **{measure: total(f"{measure}_total") for measure in MEASURES}
    )
    subtotals = enriched.groupingSets(
        grouping_sets, "characteristic", *CHART_LEVELS
    ).agg(*aggregations)
    return subtotals.select("level", "characteristic", *CHART_LEVELS, *MEASURES)


def find_unexplained_changes(form: DataFrame) -> DataFrame:
    """Return the residuals of lines whose closing balance differs from opening balance plus turnover.

    Foreign-currency residuals are expected because exchange rates change. A home-currency residual means
    that accounts entered or left the line with a balance, or changed their type or currency.
    """

    def build_residual_expr(suffix: str) -> str:
        net_movement = movement(
            "characteristic", f"turn_deb_{suffix}", f"turn_cre_{suffix}"
        )
        return cast_to_total(
            f"balance_out_{suffix} - balance_in_{suffix} - coalesce({net_movement}, 0)"
        )

    residuals = form.select(
        *FORM_LINE_KEY,
        *aliased_columns(
            unexplained_rub=build_residual_expr("rub"),
            unexplained_val=build_residual_expr("val"),
        ),
    )
    return residuals.filter("unexplained_rub <> 0 OR unexplained_val <> 0")


def compute_restatement(filed: DataFrame, current: DataFrame) -> DataFrame:
    """Return one row per line and total ``figure`` that differs between two forms; missing lines count as zero."""
    forms = union_all(
        [with_labels(filed, is_filed=True), with_labels(current, is_filed=False)]
    )
    unpivoted_measures = explode_records(
        record(figure=literal(measure), amount=f"{measure}_total")
        for measure in MEASURES
    )
    aggregations = aliased_columns(
        filed=total("amount", where="is_filed"),
        restated=total("amount", where="NOT is_filed"),
    )
    comparison = (
        forms.select(*FORM_LINE_KEY, "is_filed", unpivoted_measures)
        .groupBy(*FORM_LINE_KEY, "figure")
        .agg(*aggregations)
    )
    return comparison.filter("filed <> restated").select(
        "*", *aliased_columns(difference=cast_to_total("restated - filed"))
    )


def get_required_balance_dates(months: Period) -> list[date]:
    """Return the balance dates the form needs: the day before ``months`` and each month end."""
    return [months.eve, *(month.last for month in months.months())]


def _aggregate_account_months(entries: DataFrame) -> DataFrame:
    """Aggregate balance, turnover and version rows into the measures and latest version per account and month."""
    # A month-end balance is also the next month's opening balance.
    month_ends_expr = "if(on_date = last_day(on_date), array(on_date, last_day(on_date + 1)), array(last_day(on_date)))"
    aggregations = aliased_columns(
        version=f"max(struct(data_actual_date, {LEDGER_ACCOUNT_EXPR} AS ledger_account, char_type, currency_code))"
        " FILTER (WHERE NOT is_eve AND data_actual_date IS NOT NULL)",
        balance_in="max(balance_out_rub) FILTER (WHERE is_eve)",
        turn_deb="sum(debet_amount_rub) FILTER (WHERE NOT is_eve)",
        turn_cre="sum(credit_amount_rub) FILTER (WHERE NOT is_eve)",
        balance_out="max(balance_out_rub) FILTER (WHERE on_date = to_date)",
    )
    entries_by_month = entries.selectExpr("*", f"explode({month_ends_expr}) AS to_date")
    entries_by_month = entries_by_month.selectExpr(
        "*", "last_day(on_date) < to_date AS is_eve"
    )
    return (
        entries_by_month.groupBy("account_rk", "to_date")
        .agg(*aggregations)
        .filter("version IS NOT NULL")
    )


def _build_form_lines(
    account_months: DataFrame, chart: DataFrame, months: Period
) -> DataFrame:
    in_home_currency = is_home_currency("version.currency_code")
    aggregations = {}
    for measure in MEASURES:
        home_total = total(measure, where=in_home_currency)
        foreign_total = total(measure, where=f"NOT {in_home_currency}")
        aggregations |= {
            f"{measure}_rub": home_total,
            f"{measure}_val": foreign_total,
            f"{measure}_total": cast_to_total(f"{home_total} + {foreign_total}"),
        }
    group_keys = aliased_columns(
        ledger_account="version.ledger_account", characteristic="version.char_type"
    )
    lines = (
        account_months.filter(months.covers("to_date"))
        .groupBy("to_date", *group_keys)
        .agg(*aliased_columns(**aggregations))
    )
    return _join_chart_of_accounts(lines, chart, months, "chapter").selectExpr(
        "trunc(to_date, 'month') AS from_date",
        "to_date",
        "chapter",
        "ledger_account",
        "characteristic",
        *aggregations,
    )


def _join_chart_of_accounts(
    lines: DataFrame, chart: DataFrame, months: Period, *columns: str
) -> DataFrame:
    spans = build_timeline(chart, CHART_VALIDITY, columns, months)
    chart_lookup = spans.selectExpr(
        "CAST(ledger_account AS STRING) AS ledger_account", *SPAN_COLUMNS, *columns
    )
    return join_as_of(lines, chart_lookup, ["ledger_account"], "to_date")
