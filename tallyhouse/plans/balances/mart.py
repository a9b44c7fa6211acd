"""The account balance mart: daily account balances enriched with department and currency name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import all_not_null, literal, aliased_columns
from tallyhouse.operators.dedup import COPIES_COLUMN, deduplicate_with_counts
from tallyhouse.operators.joins import (
    join_one_to_many,
    join_lookup,
    lookup_with_default,
)
from tallyhouse.plans.balances.breaks import CLOSING_COLUMN, OPENING_COLUMN

# Default name for currencies missing from the lookup table.
UNKNOWN_CURRENCY = "-1"
MART_COLUMNS = (
    "account_rk",
    "currency_name",
    "department_rk",
    "effective_date",
    OPENING_COLUMN,
    CLOSING_COLUMN,
)

_NULL_CHECK_COLUMNS = {
    "no_date": "effective_date",
    "no_opening": OPENING_COLUMN,
    "no_closing": CLOSING_COLUMN,
}


def with_currency_name(accounts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Join each account to every current or historical name of its currency, defaulting to ``'-1'``."""
    currency_names = (
        currencies.filter("currency_name <> ''")
        .select("currency_cd", "currency_name")
        .distinct()
    )
    return lookup_with_default(
        accounts, currency_names, ["currency_cd"], "currency_name", UNKNOWN_CURRENCY
    )


def account_balance_turnover(
    accounts: DataFrame, balances: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Return one row per account row, balance row and currency name, retaining accounts without balances."""
    return join_one_to_many(
        with_currency_name(accounts, currencies), balances, ["account_rk"]
    ).select(*MART_COLUMNS)


def compute_mart_completeness(
    accounts: DataFrame, balances: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Count the :func:`account_balance_turnover` rows that are missing each field, per department.

    Multiplies the per-account counts from both sides of the join to avoid building the mart.
    """
    null_counts = {
        metric: f"count_if({column} IS NULL)"
        for metric, column in _NULL_CHECK_COLUMNS.items()
    }
    counts = aliased_columns(
        mart_rows="count(*)",
        complete=f"count_if({all_not_null(_NULL_CHECK_COLUMNS.values())})",
        **null_counts,
    )
    enriched_accounts = with_currency_name(
        deduplicate_with_counts(accounts), currencies
    )
    account_counts = join_lookup(
        enriched_accounts, balances.groupBy("account_rk").agg(*counts), ["account_rk"]
    )

    def weighted_count_expr(count_column: str, where: str = "true") -> str:
        # An account without balances has one mart row, in which the date and both balances are null.
        return f"sum(if({where}, {COPIES_COLUMN} * coalesce({count_column}, 1), 0))"

    is_unknown_currency = f"currency_name = {literal(UNKNOWN_CURRENCY)}"
    report_aggs = aliased_columns(
        mart_rows=weighted_count_expr("mart_rows"),
        accounts="count(DISTINCT account_rk)",
        no_currency=weighted_count_expr("mart_rows", where=is_unknown_currency),
        **{metric: weighted_count_expr(metric) for metric in _NULL_CHECK_COLUMNS},
        complete_share=f"{weighted_count_expr('complete', where=f'complete > 0 AND NOT {is_unknown_currency}')} / {weighted_count_expr('mart_rows')}",
    )
    return account_counts.groupBy("department_rk").agg(*report_aggs)
