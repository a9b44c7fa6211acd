"""Streaming jobs whose results do not depend on arrival order, batch boundaries or restarts.

Each job takes a stream of raw rows and a warehouse, and returns the running query. See
:func:`tallyhouse.streaming.batches.consume` for the trigger interval ``every``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.accounting import total
from tallyhouse.functions.dates import utc_date, utc_hour
from tallyhouse.functions.sql import all_not_null, literal, aliased_columns
from tallyhouse.operators.dedup import deduplicate_by_key
from tallyhouse.operators.joins import filter_by_keys, union_all
from tallyhouse.operators.merge import (
    DELIVERY_DATE_COLUMN,
    get_accepted_rows,
    get_rejected_rows,
)
from tallyhouse.operators.skew import repartition_for_aggregation
from tallyhouse.operators.store import (
    add_to_totals,
    merge_into,
    find_rows_to_insert,
    quarantine,
    read_matching_partitions,
)
from tallyhouse.operators.versions import join_as_of
from tallyhouse.period import ALL_TIME
from tallyhouse.plans.balances.breaks import (
    ACCOUNT_DAY_KEY,
    PAIR_COLUMNS,
    find_mismatched_pairs,
)
from tallyhouse.plans.clients.history import CLIENT_VERSION_KEY
from tallyhouse.plans.clients.jobs import CLIENT_MART
from tallyhouse.plans.ledger.dimensions import (
    LEDGER_ACCOUNT_EXPR,
    build_account_timeline,
)
from tallyhouse.plans.ledger.marts import aggregate_daily_postings
from tallyhouse.plans.loading.deliveries import conform_deliveries, validate_deliveries
from tallyhouse.plans.loading.detail import DetailLayer, StoredDetail
from tallyhouse.plans.loading.postings import (
    ROW_HASH_EXPR,
    STORED_POSTINGS,
    clean_postings,
    explode_posting_legs,
    get_rejected_postings,
)
from tallyhouse.plans.loading.specs import ACCOUNTS, POSTINGS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.spec import Partitioning
from tallyhouse.streaming import specs
from tallyhouse.streaming.batches import MicroBatch, consume


def load_postings(
    postings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append valid, deduplicated postings to the detail table and quarantine invalid rows."""
    table = warehouse.declared(STORED_POSTINGS)

    def process_batch(batch: MicroBatch) -> None:
        quarantine(warehouse, POSTINGS, get_rejected_postings(batch.rows))
        table.append(
            find_rows_to_insert(
                table, clean_postings(batch.rows), same_time="booked_at"
            )
        )

    return consume(postings, warehouse, "load_postings", process_batch, every)


def keep_turnover_current(
    postings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update turnover per account and operating day, however late a posting arrives."""
    mart = warehouse.declared(specs.LIVE_TURNOVER)
    digest_table = warehouse.declared(specs.COUNTED_POSTINGS)

    def process_batch(batch: MicroBatch) -> None:
        hashed_df = clean_postings(batch.rows).select(
            "*", *aliased_columns(booked_on=utc_date("booked_at"), digest=ROW_HASH_EXPR)
        )
        new_df = materialize(
            find_rows_to_insert(
                digest_table, hashed_df, specs.COUNTED_POSTINGS.columns
            ),
            "fresh",
        )
        # Update the mart first: until the digests are committed, a replay finds the same new postings.
        if not batch.is_in(mart):
            add_to_totals(
                mart,
                aggregate_daily_postings(new_df),
                specs.LIVE_TURNOVER.key,
                batch.receipt,
            )
        digest_table.append(new_df.select(*specs.COUNTED_POSTINGS.columns))

    return consume(postings, warehouse, "keep_turnover_current", process_batch, every)


def monitor_ledger_activity(
    postings: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    detail: DetailLayer | None = None,
) -> StreamingQuery:
    """Count and sum the posting legs of all incoming rows per UTC hour, side, ledger account and currency.

    Accounts are snapshotted at job start from ``detail``, which defaults to the warehouse's detail layer.
    """
    activity_table = warehouse.declared(specs.LEDGER_ACTIVITY)
    accounts = (detail or StoredDetail(warehouse)).accounts
    spans = materialize(
        build_account_timeline(
            accounts, ALL_TIME, "currency_code", ledger_account=LEDGER_ACCOUNT_EXPR
        ),
        "accounts",
    )

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(activity_table):
            return
        postings_df = batch.rows.select(
            "*",
            *aliased_columns(
                on_date=utc_date("booked_at"), hour_start=utc_hour("booked_at")
            ),
        )
        # Prune validity intervals to the batch's date range to avoid scanning an account's full history for each leg.
        min_date, max_date = postings_df.selectExpr(
            "min(on_date)", "max(on_date)"
        ).first()
        overlapping_spans = spans.filter(
            f"valid_from <= {literal(max_date)} AND valid_to >= {literal(min_date)}"
        )
        hourly_df = _aggregate_hourly_activity(
            explode_posting_legs(postings_df, "on_date", "hour_start"),
            overlapping_spans,
        )
        add_to_totals(activity_table, hourly_df, specs.ACTIVITY_KEY, batch.receipt)

    return consume(postings, warehouse, "monitor_ledger_activity", process_batch, every)


def merge_accounts(
    deliveries: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert complete account deliveries, keeping the latest ``load_date`` per key regardless of arrival order."""
    table = warehouse.declared(specs.LIVE_ACCOUNTS)

    def get_latest_records(
        existing_df: DataFrame | None, accepted_df: DataFrame
    ) -> DataFrame:
        return deduplicate_by_key(
            (
                accepted_df
                if existing_df is None
                else existing_df.unionByName(accepted_df)
            ),
            ACCOUNTS.key,
            DELIVERY_DATE_COLUMN,
        )

    def process_batch(batch: MicroBatch) -> None:
        conformed_df = conform_deliveries(batch.rows, ACCOUNTS)
        validated_df = validate_deliveries(conformed_df, ACCOUNTS)
        quarantine(
            warehouse, ACCOUNTS, get_rejected_rows(conformed_df, validated_df, ACCOUNTS)
        )
        merge_into(
            table, get_accepted_rows(validated_df), ACCOUNTS.key, get_latest_records
        )

    return consume(deliveries, warehouse, "merge_accounts", process_batch, every)


def alert_balance_breaks(
    balances: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append an alert for each distinct balance break as soon as the balances for both days have arrived."""
    alerts = warehouse.declared(specs.BREAK_ALERTS)
    seen = warehouse.declared(specs.SEEN_BALANCES)

    def process_batch(batch: MicroBatch) -> None:
        incoming_df = batch.rows.filter(all_not_null(ACCOUNT_DAY_KEY))
        alerts.append(
            find_rows_to_insert(alerts, _find_new_balance_breaks(incoming_df, seen))
        )
        if not batch.is_in(seen):
            seen.append(incoming_df, batch.receipt)

    return consume(balances, warehouse, "alert_balance_breaks", process_batch, every)


def admit_clients(
    clients: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append the first row of each client version to the client mart and drop later duplicates."""
    mart = warehouse.table(CLIENT_MART, Partitioning.by_month("effective_from_date"))
    if not mart.exists():
        mart.create(clients.schema)

    def process_batch(batch: MicroBatch) -> None:
        mart.append(
            find_rows_to_insert(
                mart,
                deduplicate_by_key(batch.rows, CLIENT_VERSION_KEY),
                CLIENT_VERSION_KEY,
            )
        )

    return consume(clients, warehouse, "admit_clients", process_batch, every)


def _aggregate_hourly_activity(legs: DataFrame, spans: DataFrame) -> DataFrame:
    """Count and sum posting legs. Each task streams the legs and holds only its partition of spans or aggregates."""
    enriched_df = join_as_of(
        legs, spans.hint("shuffle_hash"), ["account_rk"], "on_date"
    )
    grouped = repartition_for_aggregation(enriched_df, *specs.ACTIVITY_KEY).groupBy(
        *specs.ACTIVITY_KEY
    )
    return grouped.agg(*aliased_columns(legs="count(*)", amount=total("amount")))


def _find_new_balance_breaks(incoming_df: DataFrame, seen: Table) -> DataFrame:
    """Return distinct balance breaks among incoming rows, or between them and stored rows for adjacent days."""
    if seen.is_blank():
        return (
            find_mismatched_pairs(incoming_df, incoming_df)
            .select(*PAIR_COLUMNS)
            .distinct()
        )
    adjacent_dates_expr = (
        "explode(array(effective_date - 1, effective_date + 1)) AS effective_date"
    )
    lookup_keys = incoming_df.selectExpr("account_rk", adjacent_dates_expr)
    adjacent_df = materialize(
        filter_by_keys(
            read_matching_partitions(seen, lookup_keys), lookup_keys, ACCOUNT_DAY_KEY
        ),
        "neighbours",
    )
    breaks_df = union_all(
        [
            find_mismatched_pairs(union_all([adjacent_df, incoming_df]), incoming_df),
            find_mismatched_pairs(incoming_df, adjacent_df),
        ]
    )
    return breaks_df.select(*PAIR_COLUMNS).distinct()
