"""Jobs that refill the loan tables and rebuild the loan-holiday mart."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import is_in
from tallyhouse.operators.conform import conform
from tallyhouse.operators.merge import upsert
from tallyhouse.operators.quality import require_unique_keys, count_row_changes
from tallyhouse.operators.store import merge_into, quarantine
from tallyhouse.plans.loading.deliveries import (
    conform_deliveries,
    merge_deliveries,
    stage,
)
from tallyhouse.plans.loading.feeds import Feed
from tallyhouse.plans.loans.mart import MART_COLUMNS, PERIOD_COLUMN, loan_holiday_info
from tallyhouse.plans.loans.refill import Refill
from tallyhouse.plans.loans.specs import CURRENCY_NAMES, DEALS, HOLIDAYS_TABLE, PRODUCTS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.audit import AuditLog
from tallyhouse.sources.csv_files import Dialect
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import STATE, Table, Warehouse
from tallyhouse.spec import Partitioning

LOAN_MART = "dm.loan_holiday_info"
REFILL_DIALECT = Dialect(",", "cp1251")

_DEDUPLICATED_MARKER = "one row per key"


def get_loan_mart(warehouse: Warehouse) -> Table:
    return warehouse.table(LOAN_MART, Partitioning.by_day(PERIOD_COLUMN))


def refill_loan_mart(
    spark: SparkSession, feed_dir: str, warehouse_dir: str, run_id: str | None = None
) -> DataFrame:
    """Merge the deal, product and currency files into their tables, then rebuild and return the mart.

    Each table is updated atomically and the merges are idempotent, so an interrupted job can
    safely be rerun.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    log = AuditLog(warehouse, "refill_loan_mart", run_id)
    loaders = (
        (_load_refill, DEALS),
        (_load_refill, PRODUCTS),
        (_load_currency_names, CURRENCY_NAMES),
    )
    make_feed = partial(Feed, spark, feed_dir, dialect=REFILL_DIALECT)
    run_concurrently(
        spark,
        (partial(loader, warehouse, make_feed(spec), log) for loader, spec in loaders),
    )
    mart = get_loan_mart(warehouse)
    with log.step("rebuild_loan_holiday_info"):
        mart.replace(compute_expected_mart_rows(warehouse))
    return mart.read().select(*MART_COLUMNS)


def merge_refill(warehouse: Warehouse, refill: Refill) -> Table:
    """Quarantine invalid stored and feed rows, check the rest for unique keys, and upsert the feed.

    Stored rows are cleaned only if the table is not already marked as deduplicated. Once it is, a
    refill reads and rewrites only the partitions present in the feed.
    """
    spec = refill.spec
    table = warehouse.table(refill.spec.name, refill.spec.partitioning)
    if table.notes.get(STATE) == _DEDUPLICATED_MARKER and not table.is_blank():
        _, feed = _deduplicate_and_validate_inputs(warehouse, refill.without_stored())
        merge_into(
            table,
            feed,
            spec.key,
            partial(upsert, spec=spec),
            {STATE: _DEDUPLICATED_MARKER},
        )
    else:
        table.replace(
            upsert(*_deduplicate_and_validate_inputs(warehouse, refill), spec),
            notes={STATE: _DEDUPLICATED_MARKER},
        )
    return table


def reload_from_feed(warehouse: Warehouse, refill: Refill) -> Table:
    """Overwrite the table with the deduplicated feed. Versions missing from the feed are lost."""
    _, feed = _deduplicate_and_validate_inputs(warehouse, refill.without_stored())
    table = warehouse.table(refill.spec.name, refill.spec.partitioning)
    table.replace(feed, notes={STATE: _DEDUPLICATED_MARKER})
    return table


def compute_expected_mart_rows(warehouse: Warehouse) -> DataFrame:
    """Compute the expected mart rows from the stored deals, holidays and products."""
    return loan_holiday_info(
        *(
            warehouse.table(name).read()
            for name in (DEALS.name, HOLIDAYS_TABLE, PRODUCTS.name)
        )
    )


def rebuild_changed_periods(warehouse: Warehouse, expected: DataFrame) -> DataFrame:
    """Overwrite only the mart partitions that differ from ``expected`` and return change counts per period."""
    mart = get_loan_mart(warehouse)
    if not mart.exists():
        mart.create(expected.schema)
    report = materialize(
        count_row_changes(mart.read(), expected, PERIOD_COLUMN), "mart-changes"
    )
    if changed_periods := [
        row[PERIOD_COLUMN]
        for row in report.filter("rows_added + rows_removed > 0").collect()
    ]:
        mart.replace(
            expected.filter(is_in(PERIOD_COLUMN, changed_periods)), changed_periods
        )
    return report


def _deduplicate_and_validate_inputs(
    warehouse: Warehouse, refill: Refill
) -> tuple[DataFrame, DataFrame]:
    """Quarantine rejects and return the deduplicated stored and feed rows, materialized for the key check and merge."""
    tasks = [partial(materialize, df, "one-per-key") for df in refill.one_per_key()]
    tasks.append(partial(quarantine, warehouse, refill.spec, refill.rejected()))
    stored, feed, _ = run_concurrently(warehouse.spark, tasks)
    require_unique_keys({"stored": stored, "feed": feed}, refill.spec.key)
    return stored, feed


def _load_refill(warehouse: Warehouse, feed: Feed, log: AuditLog) -> None:
    spec = feed.spec
    with log.step(f"stage_{spec.table}"):
        staged = stage(warehouse, spec, conform(feed.read_extract(), spec.types))
    with log.step(f"insert_{spec.table}"):
        merge_refill(warehouse, Refill(spec, warehouse.declared(spec).read(), staged))


def _load_currency_names(warehouse: Warehouse, feed: Feed, log: AuditLog) -> None:
    spec = feed.spec
    warehouse.declared(spec)
    if delivery_dates := feed.delivery_dates():
        with log.step(f"stage_{spec.table}"):
            staged = stage(
                warehouse,
                spec,
                conform_deliveries(feed.read_deliveries(delivery_dates), spec),
            )
        with log.step(f"insert_{spec.table}"):
            merge_deliveries(warehouse, spec, staged)
