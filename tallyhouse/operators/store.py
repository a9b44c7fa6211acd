"""Incremental table writes that minimize how much existing data is read and shuffled."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import identifier, is_in, literal, aliased_columns
from tallyhouse.operators.joins import join_lookup, find_new_rows
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import TableMetadata, Table, Warehouse
from tallyhouse.spec import TableSpec

CombineFn = Callable[[DataFrame | None, DataFrame], DataFrame]


def merge_into(
    table: Table,
    incoming: DataFrame,
    key: Sequence[str],
    combine: CombineFn,
    metadata: TableMetadata | None = None,
) -> None:
    """Upsert ``incoming``, replacing the existing rows that match its keys with ``combine(matched, incoming)``.

    ``incoming`` should have few rows per key and be materialized, since it is read several times. The
    key must include the table's partition column. Only affected partitions are rewritten, and
    unmatched existing rows bypass ``combine``, whose first argument is None if the table is empty.
    """
    if table.is_blank():
        table.replace(combine(None, incoming), notes=metadata)
        return
    partition_dates = table.days_of(incoming)
    existing = table.read(partition_dates)
    incoming_keys = incoming.select(*key)
    matched = join_lookup(existing, incoming_keys, key, "left_semi", nulls_match=True)
    unmatched = join_lookup(existing, incoming_keys, key, "left_anti", nulls_match=True)
    table.replace(
        unmatched.unionByName(combine(matched, incoming)), partition_dates, metadata
    )


def add_to_totals(
    table: Table,
    increments: DataFrame,
    key: Sequence[str],
    metadata: TableMetadata | None = None,
) -> None:
    """Add ``increments``, one row per key, to a table whose non-key columns are all running totals."""
    sum_exprs = {
        name: f"CAST(sum({identifier(name)}) AS {data_type})"
        for name, data_type in increments.dtypes
        if name not in key
    }

    def sum_by_key(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
        return (
            incoming
            if existing is None
            else existing.unionByName(incoming)
            .groupBy(*key)
            .agg(*aliased_columns(**sum_exprs))
        )

    merge_into(
        table,
        increments if table.is_blank() else materialize(increments, "increments"),
        key,
        sum_by_key,
        metadata,
    )


def read_matching_partitions(table: Table, df: DataFrame) -> DataFrame:
    """Read the rows whose partition date appears in ``df``, or all rows if the table is unpartitioned."""
    partition_dates = table.days_of(df)
    if partition_dates is None:
        return table.read()
    partition_column = table.partitioning.column
    null_date_filter = (
        f"{partition_column} IS NULL" if None in partition_dates else "false"
    )
    return table.read(partition_dates).filter(
        f"{is_in(partition_column, filter(None, partition_dates))} OR {null_date_filter}"
    )


def find_rows_to_insert(
    table: Table,
    incoming: DataFrame,
    key: Sequence[str] | None = None,
    same_time: str | None = None,
) -> DataFrame:
    """Return the rows of ``incoming`` (one per key) that are not in the table. The key defaults to all columns.

    ``same_time`` names a timestamp column in the key. If set, only existing rows within its range in
    ``incoming`` are compared, so the scan can use file statistics to skip other batches.
    """
    if table.is_blank():
        return incoming
    incoming = materialize(incoming, "arriving")
    existing = read_matching_partitions(table, incoming)
    if same_time:
        bounds = incoming.selectExpr(
            f"unix_micros(min({same_time}))", f"unix_micros(max({same_time}))"
        ).first()
        min_ts, max_ts = (
            f"timestamp_micros(bigint({literal(bound)}))" for bound in bounds
        )
        existing = existing.filter(
            f"{same_time} BETWEEN {min_ts} AND {max_ts} OR {same_time} IS NULL"
        )
    return find_new_rows(incoming, existing, key or incoming.columns)


def get_quarantine_table(warehouse: Warehouse, spec: TableSpec) -> Table:
    """Return the quarantine table, which stores rows rejected during a load with their ``reject_reason``."""
    return warehouse.table(f"quarantine.{spec.table}")


def quarantine(warehouse: Warehouse, spec: TableSpec, rejected: DataFrame) -> None:
    """Append rejected rows to the quarantine table for inspection. Reruns do not add duplicates."""
    table = get_quarantine_table(warehouse, spec)
    table.append(find_rows_to_insert(table, rejected.distinct()))
