"""The nightly load of the six ledger feeds into the detail layer."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import aliased_columns
from tallyhouse.operators.conform import LOADABLE_COLUMN, conform
from tallyhouse.operators.dedup import COPIES_COLUMN
from tallyhouse.operators.quality import union_table_reports
from tallyhouse.operators.skew import repeat_rows
from tallyhouse.plans.loading.deliveries import (
    EXTRACT_KEY,
    LOADS_KEY,
    LoadCounts,
    ValidateFn,
    recover_audit_log,
    conform_deliveries,
    build_load_metadata,
    merge_with_audit,
    stage,
)
from tallyhouse.plans.loading.feeds import Feed
from tallyhouse.plans.loading.postings import (
    STAGED_TYPES,
    STORED_POSTINGS,
    replace_postings,
    validate_postings,
)
from tallyhouse.plans.loading.specs import (
    CURRENCIES,
    DELIVERED_TABLES,
    LEDGER_TABLES,
    POSTINGS,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.audit import AuditLog
from tallyhouse.sources.csv_files import OTHER_FIELDS, Dialect, FeedLayoutError
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.spec import TableSpec

# The job's name in the audit log.
JOB_NAME = "insert_data"


def get_feed_dialect(spec: TableSpec, single_line: Collection[str] = ()) -> Dialect:
    """Return a ledger feed's CSV dialect: semicolon-separated, in Latin-1 for currencies and UTF-8 otherwise."""
    return Dialect(
        ";",
        "latin-1" if spec is CURRENCIES else "utf-8",
        multi_line=spec.table not in single_line,
    )


def ledger_feed(
    spark: SparkSession,
    feed_dir: str,
    spec: TableSpec,
    single_line: Collection[str] = (),
) -> Feed:
    return Feed(spark, feed_dir, spec, get_feed_dialect(spec, single_line))


def load_ledger_feeds(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str,
    run_id: str | None = None,
    keep_repeats: bool = False,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Incrementally load ``feed_dir`` and return each table's row counts across all its loads.

    Missing tables are created, but a missing feed fails the job before anything is loaded. Each table
    commits its file fingerprints atomically with its data, so the job is idempotent and can be rerun
    after an interruption without losing or duplicating rows.

    Identical postings are deduplicated. Set ``keep_repeats`` for a source that never resends a row, and
    whose identical rows are therefore separate payments. ``single_line`` lists the tables whose fields
    never contain a line break, which lets Spark split their large files across tasks.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    log = AuditLog(warehouse, JOB_NAME, run_id)
    get_feed = partial(ledger_feed, spark, feed_dir, single_line=single_line)
    merge_tasks = (
        partial(_load_deliveries, warehouse, get_feed(spec), log)
        for spec in DELIVERED_TABLES
    )
    run_concurrently(
        spark,
        [
            partial(_load_extract, warehouse, get_feed(POSTINGS), log, keep_repeats),
            *merge_tasks,
        ],
    )
    return union_table_reports(
        {
            spec.table: _compute_load_totals(warehouse.table(spec.name))
            for spec in LEDGER_TABLES
        }
    )


def stage_postings(
    warehouse: Warehouse, raw_df: DataFrame, validate: ValidateFn | None = None
) -> DataFrame:
    """Deduplicate and stage postings. They have no key, so all columns are compared, even those not loaded."""
    extra_columns = [OTHER_FIELDS] if OTHER_FIELDS in raw_df.columns else []
    return stage(
        warehouse, POSTINGS, conform(raw_df, STAGED_TYPES, keep=extra_columns), validate
    )


def _load_deliveries(warehouse: Warehouse, feed: Feed, log: AuditLog) -> None:
    spec = feed.spec
    recover_audit_log(warehouse, spec)
    if pending := _get_pending_deliveries(warehouse.declared(spec), feed):
        with log.step(f"stage_{spec.table}"):
            staged_df = stage(
                warehouse, spec, conform_deliveries(feed.read_deliveries(pending), spec)
            )
        merge_with_audit(warehouse, spec, staged_df, log, pending)


def _get_pending_deliveries(table: Table, feed: Feed) -> dict[date, str]:
    """Return the fingerprints of the deliveries to merge, keyed by delivery date.

    All deliveries after a late or corrected one are replayed, so newer values still take precedence.
    """
    loaded = {
        date.fromisoformat(day): load["fingerprint"]
        for day, load in table.notes.get(LOADS_KEY, {}).items()
    }
    available = {day: feed.fingerprint(day) for day in feed.delivery_dates()}
    first_pending_date = min(
        (day for day in available if available[day] != loaded.get(day)),
        default=date.max,
    )
    if archived := sorted(
        str(day) for day in loaded if day > first_pending_date and day not in available
    ):
        raise FeedLayoutError(
            f"{table.name} can take the late delivery of {first_pending_date} only along with {archived}"
        )
    return {
        day: fingerprint
        for day, fingerprint in available.items()
        if day >= first_pending_date
    }


def _load_extract(
    warehouse: Warehouse, feed: Feed, log: AuditLog, keep_repeats: bool
) -> None:
    recover_audit_log(warehouse, POSTINGS)
    table = warehouse.declared(STORED_POSTINGS)
    previous_load = table.notes.get(LOADS_KEY, {}).get(EXTRACT_KEY, {})
    fingerprint = feed.fingerprint() + (" with repeats" if keep_repeats else "")
    if previous_load.get("fingerprint") == fingerprint:
        return
    with log.step(f"stage_{POSTINGS.table}"):
        staged_df = stage_postings(warehouse, feed.read_extract(), validate_postings)
    if keep_repeats:
        staged_df = repeat_rows(staged_df, COPIES_COLUMN).selectExpr(
            f"* EXCEPT ({COPIES_COLUMN}, copy_number)", f"1L AS {COPIES_COLUMN}"
        )
    with log.step(f"insert_{POSTINGS.table}") as counts:
        counts.update(_count_extract_rows(staged_df)._asdict())
        replace_postings(
            warehouse,
            staged_df,
            build_load_metadata(
                table, log, {EXTRACT_KEY: {"fingerprint": fingerprint, **counts}}
            ),
        )


def _count_extract_rows(staged_df: DataFrame) -> LoadCounts:
    counts = aliased_columns(
        read=f"coalesce(sum({COPIES_COLUMN}), 0)",
        distinct="count(*)",
        valid=f"count_if({LOADABLE_COLUMN})",
    )
    read_count, distinct_count, valid_count = staged_df.agg(*counts).first()
    return LoadCounts(
        read_count,
        rows_repeated=read_count - distinct_count,
        rows_rejected=distinct_count - valid_count,
        rows_inserted=valid_count,
    )


def _compute_load_totals(table: Table) -> DataFrame:
    loads = table.notes.get(LOADS_KEY, {}).values()

    def sum_as_literal(*metrics: str) -> str:
        return f"{sum(load[metric] for load in loads for metric in metrics)}L"

    totals = aliased_columns(
        rows_read=sum_as_literal("rows_read"),
        rows_repeated=sum_as_literal("rows_repeated"),
        rows_rejected=sum_as_literal("rows_rejected"),
        rows_accepted=sum_as_literal("rows_inserted", "rows_updated", "rows_unchanged"),
        rows_stored="count(*)",
    )
    return table.read().agg(*totals)
