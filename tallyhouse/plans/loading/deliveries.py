"""Stage, validate and merge the dated deliveries of any keyed table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import aliased_columns
from tallyhouse.operators.conform import LOADABLE_COLUMN, conform
from tallyhouse.operators.dedup import COPIES_COLUMN, deduplicate_with_counts
from tallyhouse.operators.merge import (
    DELIVERY_DATE_COLUMN,
    get_accepted_rows,
    apply_deliveries,
    classify_delivery_actions,
    get_merge_candidates,
    get_rejected_rows,
)
from tallyhouse.operators.store import merge_into, quarantine, read_matching_partitions
from tallyhouse.sources.audit import AuditLog
from tallyhouse.sources.csv_files import OTHER_FIELDS
from tallyhouse.sources.scratch import materialize_partitioned
from tallyhouse.sources.warehouse import TableMetadata, Table, Warehouse
from tallyhouse.spec import TableSpec

LOADS_KEY = "loads"
EXTRACT_KEY = "extract"
_LATEST_LOAD_KEY = "latest_load"

ValidateFn = Callable[[DataFrame], DataFrame]


class LoadCounts(NamedTuple):
    """Row counts by outcome for one delivery. The last five fields sum to ``rows_read``."""

    rows_read: int = 0
    rows_repeated: int = 0
    rows_rejected: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_unchanged: int = 0


def stage(
    warehouse: Warehouse,
    spec: TableSpec,
    conformed_df: DataFrame,
    validate: ValidateFn | None = None,
) -> DataFrame:
    """Overwrite the staging table with the deduplicated rows and return them with their ``copies`` count.

    Records that differ only in ``other_fields`` are not duplicates, although those fields are not stored.
    If given, ``validate`` adds the ``loadable`` flag after deduplication. The staging table is then
    partitioned by that flag, so rejected rows can be read without scanning the valid ones.
    """
    staging_table = warehouse.table(f"stage.{spec.table}")
    deduplicated_df = deduplicate_with_counts(conformed_df).drop(OTHER_FIELDS)
    if validate:
        staging_table.replace_apart(validate(deduplicated_df), LOADABLE_COLUMN)
    else:
        staging_table.replace(deduplicated_df)
    return staging_table.read()


def conform_deliveries(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    return conform(raw_df, spec.types, keep=[DELIVERY_DATE_COLUMN])


def validate_deliveries(deliveries_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Materialize the merge candidates of conformed deliveries for reuse by the quarantine, counts and merge."""
    return materialize_partitioned(
        get_merge_candidates(deliveries_df, spec), "offered", "disputed"
    )


def merge_deliveries(
    warehouse: Warehouse, spec: TableSpec, deliveries_df: DataFrame
) -> Table:
    """Quarantine the invalid rows of conformed deliveries and upsert the rest, oldest delivery first.

    Changes are committed once, at the end, so an interrupted merge leaves the table unchanged.
    """
    return _quarantine_and_upsert(
        warehouse, spec, deliveries_df, validate_deliveries(deliveries_df, spec)
    )


def merge_with_audit(
    warehouse: Warehouse,
    spec: TableSpec,
    deliveries_df: DataFrame,
    log: AuditLog,
    fingerprints: Mapping[date, str] | None = None,
) -> None:
    """Merge as in :func:`merge_deliveries`, writing start and end audit records for each delivery.

    The row counts and the file ``fingerprints`` are also saved in the table metadata,
    so a restarted job can identify the deliveries that are already loaded.
    """
    if fingerprints is None:
        fingerprints = {
            day: ""
            for (day,) in deliveries_df.select(DELIVERY_DATE_COLUMN)
            .distinct()
            .collect()
        }
    task = f"insert_{spec.table}"
    days = sorted(fingerprints)
    for day in days:
        log.start(task, day)

    table = warehouse.declared(spec)
    candidates_df = validate_deliveries(deliveries_df, spec)
    counts = dict.fromkeys(days, LoadCounts()) | _count(
        table, spec, deliveries_df, get_accepted_rows(candidates_df)
    )
    loads = {
        day.isoformat(): {"fingerprint": fingerprints[day], **counts[day]._asdict()}
        for day in days
    }
    _quarantine_and_upsert(
        warehouse,
        spec,
        deliveries_df,
        candidates_df,
        build_load_metadata(table, log, loads),
    )

    for day in days:
        log.end(task, day, **counts[day]._asdict())


def build_load_metadata(
    table: Table, log: AuditLog, loads: Mapping[str, Mapping]
) -> TableMetadata:
    """Build metadata that adds ``loads``, keyed by delivery date or ``EXTRACT_KEY``, to the table's load history."""
    latest_load = {"dag_id": log.dag_id, "run_id": log.run_id, "loads": list(loads)}
    return {
        LOADS_KEY: {**table.notes.get(LOADS_KEY, {}), **loads},
        _LATEST_LOAD_KEY: latest_load,
    }


def recover_audit_log(warehouse: Warehouse, spec: TableSpec) -> None:
    """Write any end audit records that are missing because a run was interrupted just after its commit."""
    metadata = warehouse.table(spec.name).notes
    if latest_load := metadata.get(_LATEST_LOAD_KEY):
        log = AuditLog(warehouse, latest_load["dag_id"], latest_load["run_id"])
        task = f"insert_{spec.table}"
        for load_key in latest_load["loads"]:
            day = None if load_key == EXTRACT_KEY else date.fromisoformat(load_key)
            if not log.has_finished(task, day):
                log.end(
                    task,
                    day,
                    **{
                        metric: metadata[LOADS_KEY][load_key][metric]
                        for metric in LoadCounts._fields
                    },
                )


def _quarantine_and_upsert(
    warehouse: Warehouse,
    spec: TableSpec,
    deliveries_df: DataFrame,
    candidates_df: DataFrame,
    metadata: TableMetadata | None = None,
) -> Table:
    quarantine(warehouse, spec, get_rejected_rows(deliveries_df, candidates_df, spec))
    table = warehouse.declared(spec)
    merge_into(
        table,
        get_accepted_rows(candidates_df),
        spec.key,
        partial(apply_deliveries, spec=spec),
        metadata,
    )
    return table


def _count(
    table: Table, spec: TableSpec, deliveries_df: DataFrame, accepted_df: DataFrame
) -> dict[date, LoadCounts]:
    """Compute the per-delivery row counts that merging conformed or staged deliveries would produce.

    The counts use a separate query, because metrics observed during the write would double-count
    a stage that is retried after an executor is lost.
    """
    deduplicated_df = (
        deliveries_df
        if COPIES_COLUMN in deliveries_df.columns
        else deduplicate_with_counts(deliveries_df)
    )
    read_counts_df = deduplicated_df.groupBy(DELIVERY_DATE_COLUMN).agg(
        *aliased_columns(rows_read=f"sum({COPIES_COLUMN})", distinct_rows="count(*)")
    )
    existing_df = (
        None if table.is_blank() else read_matching_partitions(table, accepted_df)
    )
    actions_by_delivery = classify_delivery_actions(
        existing_df, accepted_df, spec
    ).groupBy(DELIVERY_DATE_COLUMN)
    action_counts = aliased_columns(
        rows_inserted="count_if(action = 'insert')",
        rows_updated="count_if(action = 'update')",
        rows_unchanged="count_if(action = 'unchanged')",
    )
    derived_counts = aliased_columns(
        rows_repeated="rows_read - distinct_rows",
        rows_rejected="distinct_rows - rows_inserted - rows_updated - rows_unchanged",
    )
    counts_df = (
        read_counts_df.join(
            actions_by_delivery.agg(*action_counts), DELIVERY_DATE_COLUMN, "left"
        )
        .fillna(0)
        .select("*", *derived_counts)
    )
    return {
        day: LoadCounts(*counts)
        for day, *counts in counts_df.select(
            DELIVERY_DATE_COLUMN, *LoadCounts._fields
        ).collect()
    }
