"""The detail layer that feeds the marts, either read from the warehouse or derived from raw extracts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import cached_property, partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import format_date_variants
from tallyhouse.functions.sql import is_in, literal
from tallyhouse.operators.merge import (
    DELIVERY_DATE_COLUMN,
    get_accepted_rows,
    apply_deliveries,
    get_merge_candidates,
)
from tallyhouse.period import Period
from tallyhouse.plans.loading.deliveries import conform_deliveries
from tallyhouse.plans.loading.postings import STORED_POSTINGS, clean_postings
from tallyhouse.plans.loading.specs import (
    ACCOUNTS,
    BALANCES,
    CURRENCIES,
    DELIVERED_TABLES,
    EXCHANGE_RATES,
    LEDGER_ACCOUNTS,
    POSTINGS,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.extracts import read_extract
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.spec import TableSpec


class DetailLayer(Protocol):
    """Interface to clean postings, reported balances, and the versioned accounts, currencies, rates and chart of accounts."""

    accounts: DataFrame
    currencies: DataFrame
    rates: DataFrame
    chart: DataFrame

    def postings(self, period: Period | None = None) -> DataFrame: ...

    def balances(self, days: Sequence[date]) -> DataFrame: ...


class StoredDetail:
    """Detail layer backed by the warehouse tables that the nightly load writes."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    @cached_property
    def accounts(self) -> DataFrame:
        return self._warehouse.table(ACCOUNTS.name).read()

    @cached_property
    def currencies(self) -> DataFrame:
        return self._warehouse.table(CURRENCIES.name).read()

    @cached_property
    def rates(self) -> DataFrame:
        return self._warehouse.table(EXCHANGE_RATES.name).read()

    @cached_property
    def chart(self) -> DataFrame:
        return self._warehouse.table(LEDGER_ACCOUNTS.name).read()

    def postings(self, period: Period | None = None) -> DataFrame:
        table = self._warehouse.table(POSTINGS.name)
        return (
            table.read(period.days()).filter(period.covers("oper_date"))
            if period
            else table.read()
        )

    def balances(self, days: Sequence[date]) -> DataFrame:
        return self._warehouse.table(BALANCES.name).read(days)


class RawDetail:
    """Detail layer derived from raw extracts. Equivalent to loading an empty warehouse, but writes nothing."""

    def __init__(self, extract_reader: Callable[[str], DataFrame]) -> None:
        self._extract = extract_reader

    @classmethod
    def of_folder(cls, spark: SparkSession, data_dir: str) -> RawDetail:
        return cls(partial(read_extract, spark, data_dir))

    def booked_before(self, cutoff: datetime) -> RawDetail:
        """Return a view of this layer that excludes postings booked at or after ``cutoff``."""
        return self._narrowed([POSTINGS], f"booked_at < {literal(cutoff)}")

    def delivered_by(self, cutoff: date) -> RawDetail:
        """Return a view of this layer that excludes deliveries dated after ``cutoff``."""
        return self._narrowed(
            DELIVERED_TABLES, f"{DELIVERY_DATE_COLUMN} <= {literal(cutoff)}"
        )

    @cached_property
    def accounts(self) -> DataFrame:
        return _merge_raw_deliveries(
            self._extract(ACCOUNTS.table), ACCOUNTS, "account_rk"
        )

    @cached_property
    def currencies(self) -> DataFrame:
        return _merge_raw_deliveries(
            self._extract(CURRENCIES.table), CURRENCIES, "currency_rk"
        )

    @cached_property
    def rates(self) -> DataFrame:
        return _merge_raw_deliveries(
            self._extract(EXCHANGE_RATES.table), EXCHANGE_RATES, "currency_rk"
        )

    @cached_property
    def chart(self) -> DataFrame:
        return _merge_raw_deliveries(
            self._extract(LEDGER_ACCOUNTS.table), LEDGER_ACCOUNTS, "ledger_account"
        )

    def postings(self, period: Period | None = None) -> DataFrame:
        return clean_postings(self._extract(POSTINGS.table), period)

    def balances(self, days: Sequence[date]) -> DataFrame:
        raw_df = self._extract(BALANCES.table).filter(
            is_in("on_date", format_date_variants(days))
        )
        return _merge_raw_deliveries(raw_df, BALANCES, "account_rk")

    def _narrowed(self, specs: Sequence[TableSpec], condition: str) -> RawDetail:
        table_names = {spec.table for spec in specs}
        return RawDetail(
            lambda name: self._extract(name).filter(
                condition if name in table_names else "true"
            )
        )


def store_detail(
    warehouse: Warehouse, detail: DetailLayer, period: Period
) -> StoredDetail:
    """Populate an empty warehouse with the detail tables needed to build the marts for ``period``."""
    readers = {
        STORED_POSTINGS: lambda: detail.postings(period),
        BALANCES: lambda: detail.balances([period.eve]),
        ACCOUNTS: lambda: detail.accounts,
        EXCHANGE_RATES: lambda: detail.rates,
        LEDGER_ACCOUNTS: lambda: detail.chart,
    }

    def write_table(spec: TableSpec) -> None:
        warehouse.table(spec.name, spec.partitioning).replace(readers[spec]())

    run_concurrently(warehouse.spark, (partial(write_table, spec) for spec in readers))
    return StoredDetail(warehouse)


def _merge_raw_deliveries(
    raw_df: DataFrame, spec: TableSpec, entity_key: str
) -> DataFrame:
    accepted_df = get_accepted_rows(
        get_merge_candidates(conform_deliveries(raw_df, spec), spec)
    )
    # Repartition by entity key so the merge and the downstream timelines and joins share one shuffle.
    return apply_deliveries(None, accepted_df.repartition(entity_key), spec)
