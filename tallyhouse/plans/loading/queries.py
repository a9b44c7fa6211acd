"""Queries that load a single ledger extract into a temporary warehouse and return the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal
from tallyhouse.operators.conform import UNPARSEABLE_COLUMN
from tallyhouse.operators.merge import (
    DELIVERY_DATE_COLUMN,
    get_accepted_rows,
    find_corrections,
    get_merge_candidates,
)
from tallyhouse.operators.quality import union_table_reports
from tallyhouse.operators.store import get_quarantine_table
from tallyhouse.plans.loading.deliveries import (
    conform_deliveries,
    merge_deliveries,
    merge_with_audit,
)
from tallyhouse.plans.loading.jobs import JOB_NAME, stage_postings
from tallyhouse.plans.loading.postings import replace_postings, validate_postings
from tallyhouse.plans.loading.specs import (
    ACCOUNTS,
    BALANCES,
    CURRENCIES,
    EXCHANGE_RATES,
    LEDGER_ACCOUNTS,
    POSTINGS,
)
from tallyhouse.sources.audit import AuditLog, read_audit_log
from tallyhouse.sources.extracts import read_extract
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.spec import TableSpec


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every balance feed row to the detail table's schema, recording any unparseable values."""
    return _read_conformed_deliveries(spark, data_dir, BALANCES)


def reload_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the posting table with the valid rows of the full extract and return it."""
    warehouse = Warehouse.temporary(spark)
    staged = stage_postings(
        warehouse, read_extract(spark, data_dir, POSTINGS.table), validate_postings
    )
    return replace_postings(warehouse, staged).read().select(*POSTINGS.columns)


def upsert_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries of reported closing balances. Change detection treats null and 0 as equal."""
    return _upsert_into_temp_warehouse(spark, data_dir, BALANCES)


def upsert_latest_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a nightly incremental load: upsert the latest balance delivery on top of the earlier ones."""
    warehouse = Warehouse.temporary(spark)
    deliveries = _read_conformed_deliveries(spark, data_dir, BALANCES)
    latest_date = literal(
        deliveries.selectExpr(f"max({DELIVERY_DATE_COLUMN})").first()[0]
    )
    merge_deliveries(
        warehouse,
        BALANCES,
        deliveries.filter(f"{DELIVERY_DATE_COLUMN} < {latest_date}"),
    )
    return merge_deliveries(
        warehouse,
        BALANCES,
        deliveries.filter(f"{DELIVERY_DATE_COLUMN} = {latest_date}"),
    ).read()


def upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries of account versions, keeping the latest accepted row per key."""
    return _upsert_into_temp_warehouse(spark, data_dir, ACCOUNTS)


def upsert_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries of currency versions. An end date changing to or from null does not trigger an update."""
    return _upsert_into_temp_warehouse(spark, data_dir, CURRENCIES)


def upsert_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries of exchange rates, including late-arriving corrections."""
    return _upsert_into_temp_warehouse(spark, data_dir, EXCHANGE_RATES)


def upsert_ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries of the chart of accounts."""
    return _upsert_into_temp_warehouse(spark, data_dir, LEDGER_ACCOUNTS)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the balances and return the audit log: a start row and an end row with counts for each delivery."""
    warehouse = Warehouse.temporary(spark)
    merge_with_audit(
        warehouse,
        BALANCES,
        _read_conformed_deliveries(spark, data_dir, BALANCES),
        AuditLog(warehouse, JOB_NAME),
    )
    return read_audit_log(warehouse)


def delivery_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each balance or account value changed by a later delivery. Upserts do not retain this history."""

    def find_table_corrections(spec: TableSpec) -> DataFrame:
        accepted = get_accepted_rows(
            get_merge_candidates(
                _read_conformed_deliveries(spark, data_dir, spec), spec
            )
        )
        return find_corrections(accepted, spec).withColumnRenamed(
            spec.key[0], "key_date"
        )

    return union_table_reports(
        {spec.table: find_table_corrections(spec) for spec in (BALANCES, ACCOUNTS)}
    )


def quarantined_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accounts and return the quarantined rows with their reject reasons, for correction upstream."""
    warehouse = Warehouse.temporary(spark)
    merge_deliveries(
        warehouse, ACCOUNTS, _read_conformed_deliveries(spark, data_dir, ACCOUNTS)
    )
    return get_quarantine_table(warehouse, ACCOUNTS).read().drop(UNPARSEABLE_COLUMN)


def _read_conformed_deliveries(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    return conform_deliveries(read_extract(spark, data_dir, spec.table), spec)


def _upsert_into_temp_warehouse(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    return merge_deliveries(
        Warehouse.temporary(spark),
        spec,
        _read_conformed_deliveries(spark, data_dir, spec),
    ).read()
