"""Balance checks, repairs and marts computed from a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import join_one_to_many
from tallyhouse.plans.balances import breaks, jobs, mart
from tallyhouse.plans.balances.breaks import Trust
from tallyhouse.plans.loans.refill import read_currency_name_deliveries
from tallyhouse.plans.loans.specs import CURRENCY_NAMES
from tallyhouse.sources.extracts import read_extract, store_extract
from tallyhouse.sources.warehouse import Warehouse


def balance_repair_and_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full repair job and return the corrected daily balances with department and currency name."""
    return jobs.repair_balances_and_mart(
        spark, _create_warehouse_with_mart_sources(spark, data_dir).folder
    )


def adjacent_day_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each closing balance with the account's next-day opening balance, whether or not they match."""
    return breaks.get_adjacent_day_pairs(_read_balances(spark, data_dir))


def breaks_trust_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balance breaks, treating the previous day's closing balance as correct."""
    return breaks.list_breaks(_read_balances(spark, data_dir), Trust.CLOSING_SUM)


def breaks_trust_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balance breaks, treating the next day's opening balance as correct."""
    return breaks.list_breaks(_read_balances(spark, data_dir), Trust.OPENING_SUM)


def repair_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each stored opening balance to the previous day's closing balance and return the result."""
    return jobs.repair_stored_balances(
        _create_warehouse_with_balances(spark, data_dir), Trust.CLOSING_SUM
    ).read()


def repair_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each stored closing balance to the next day's opening balance and return the result."""
    return jobs.repair_stored_balances(
        _create_warehouse_with_balances(spark, data_dir), Trust.OPENING_SUM
    ).read()


def repair_cascading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair balances by carrying corrections forward while preserving each day's net movement."""
    return breaks.repair_preserving_movements(_read_balances(spark, data_dir))


def snapshot_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up, repair and roll back the stored balances, returning the restored original rows."""
    warehouse = _create_warehouse_with_balances(spark, data_dir)
    jobs.back_up_balances(warehouse)
    jobs.repair_stored_balances(warehouse, Trust.CLOSING_SUM)
    return jobs.restore_balances(warehouse).read()


def balance_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous daily series per account, forward-filling missing days with the last closing balance."""
    return breaks.forward_fill_missing_days(_read_balances(spark, data_dir))


def balance_break_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize balance breaks by month and department."""
    return breaks.summarize_breaks(
        _read_balances(spark, data_dir), _read_accounts(spark, data_dir)
    )


def left_join_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join accounts to their balances; an account row with no balances appears once."""
    return join_one_to_many(
        _read_accounts(spark, data_dir), _read_balances(spark, data_dir), ["account_rk"]
    )


def lookup_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each account row to its currency names, defaulting to ``'-1'`` if the lookup table has none."""
    return mart.with_currency_name(
        _read_accounts(spark, data_dir), read_currency_name_deliveries(spark, data_dir)
    )


def balance_turnover_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart from the unrepaired balances without writing anything."""
    return mart.account_balance_turnover(*_read_mart_sources(spark, data_dir))


def balance_turnover_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild the stored mart from the unrepaired balances and return it."""
    return jobs.rebuild_balance_mart(
        _create_warehouse_with_mart_sources(spark, data_dir)
    ).read()


def balance_mart_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart's column completeness metrics per department."""
    return mart.compute_mart_completeness(*_read_mart_sources(spark, data_dir))


def _read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "rd_account")


def _read_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "rd_account_balance")


def _read_mart_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        _read_accounts(spark, data_dir),
        _read_balances(spark, data_dir),
        read_currency_name_deliveries(spark, data_dir),
    )


def _create_warehouse_with_balances(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    store_extract(warehouse, data_dir, "rd_account_balance", jobs.BALANCES_TABLE)
    return warehouse


def _create_warehouse_with_mart_sources(
    spark: SparkSession, data_dir: str
) -> Warehouse:
    warehouse = _create_warehouse_with_balances(spark, data_dir)
    store_extract(warehouse, data_dir, "rd_account", jobs.ACCOUNTS_TABLE)
    currency_names = read_currency_name_deliveries(spark, data_dir).select(
        *CURRENCY_NAMES.columns
    )
    warehouse.table(CURRENCY_NAMES.name).replace(currency_names)
    return warehouse
