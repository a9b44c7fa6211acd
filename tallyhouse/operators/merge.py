"""Upserts: insert new keys and fully replace stored rows that have changed. Rows are never deleted.

Change detection is configured per column; see :class:`tallyhouse.spec.ChangeDetection`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import (
    to_ddl,
    identifier,
    identifiers,
    literal,
    aliased_columns,
    explode_records,
    record,
)
from tallyhouse.operators.conform import (
    REJECT_REASON_COLUMN,
    UNPARSEABLE_COLUMN,
    is_loadable,
    reject_reason,
)
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.operators.joins import join_lookup
from tallyhouse.spec import ChangeDetection, Field, TableSpec

DELIVERY_DATE_COLUMN = "load_date"
CONFLICTING_KEY = "conflicting_key"


def upsert(stored: DataFrame, incoming: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the result of merging ``incoming`` into ``stored``. Both sides must have unique, non-null keys."""
    use_incoming = f"incoming IS NOT NULL AND (stored IS NULL OR {_row_differs_expr(spec, 'stored', 'incoming')})"
    joined_df = _pack_attributes(stored, spec, "stored").join(
        _pack_attributes(incoming, spec, "incoming"), list(spec.key), "full"
    )
    return _unpack_attributes(joined_df, spec, f"if({use_incoming}, incoming, stored)")


def classify_changes(
    stored: DataFrame, incoming: DataFrame, spec: TableSpec
) -> DataFrame:
    """Dry-run :func:`upsert`, returning each incoming key's ``action`` and, for updates, ``changed_columns``."""
    change_conditions = {
        field.name: _field_differs_expr(field, "stored", "incoming")
        for field in spec.attributes
    }
    name_exprs = ", ".join(
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in change_conditions.items()
    )
    changed_columns_expr = (
        f"if(stored IS NOT NULL, nullif(concat_ws(',', array({name_exprs})), ''), NULL)"
    )
    joined_df = _pack_attributes(incoming, spec, "incoming").join(
        _pack_attributes(stored, spec, "stored"), list(spec.key), "left"
    )
    action_expr = "CASE WHEN stored IS NULL THEN 'insert' WHEN changed_columns IS NULL THEN 'unchanged' ELSE 'update' END"
    diff_df = joined_df.select(
        "*", *aliased_columns(changed_columns=changed_columns_expr)
    )
    return diff_df.select(
        *spec.key, *aliased_columns(action=action_expr), "changed_columns"
    )


def get_merge_candidates(conformed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one valid row per key and delivery, flagged ``disputed`` if the delivery has conflicting rows for the key."""
    row_expr = _attributes_struct_expr(spec)
    grouped = conformed_df.filter(is_loadable(spec)).groupBy(
        *spec.key, DELIVERY_DATE_COLUMN
    )
    aggregated_df = grouped.agg(
        *aliased_columns(
            lowest=f"min({row_expr})",
            disputed=f"NOT min({row_expr}) <=> max({row_expr})",
        )
    )
    return _unpack_attributes(
        aggregated_df, spec, "lowest", DELIVERY_DATE_COLUMN, "disputed"
    )


def get_accepted_rows(candidates_df: DataFrame) -> DataFrame:
    """Drop conflicting rows from :func:`get_merge_candidates` output, since the correct one cannot be determined."""
    return candidates_df.filter("NOT disputed").drop("disputed")


def get_rejected_rows(
    conformed_df: DataFrame, candidates_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the conformed rows that fail validation or have a key conflict, each with its ``reject_reason``."""
    join_keys = [*spec.key, DELIVERY_DATE_COLUMN]
    flagged_df = join_lookup(
        conformed_df,
        candidates_df.filter("disputed").select(*join_keys, "disputed"),
        join_keys,
    )
    reason_expr = f"coalesce({reject_reason(spec)}, {literal(CONFLICTING_KEY)}) AS {REJECT_REASON_COLUMN}"
    return flagged_df.filter(f"disputed OR NOT {is_loadable(spec)}").selectExpr(
        *spec.columns, DELIVERY_DATE_COLUMN, UNPARSEABLE_COLUMN, reason_expr
    )


def apply_deliveries(
    stored: DataFrame | None, accepted_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Upsert all deliveries in ``accepted_df`` in date order, in a single pass, and return the resulting table.

    A key has at most one accepted row per delivery, so its history is short and is replayed per key
    instead of rewriting the table once per delivery. On an initial load where all attributes use
    null-safe change detection, this reduces to selecting the latest row per key.
    """
    if stored is None and all(
        field.change is ChangeDetection.NULL_SAFE for field in spec.attributes
    ):
        return top_n_per_key(
            accepted_df, spec.key, [f"{DELIVERY_DATE_COLUMN} DESC"], 1
        ).select(*spec.columns)
    merge_lambda = f"(kept, arrival) -> if({_row_differs_expr(spec, 'kept', 'arrival.row')}, arrival.row, kept)"
    replay_expr = (
        f"aggregate(arrivals, coalesce(stored, arrivals[0].row), {merge_lambda})"
    )
    final_row_expr = f"""CASE WHEN arrivals IS NULL THEN stored
                       WHEN stored IS NULL AND size(arrivals) = 1 THEN arrivals[0].row
                       ELSE {replay_expr} END"""
    return _unpack_attributes(
        _build_key_histories(stored, accepted_df, spec, "full"), spec, final_row_expr
    )


def classify_delivery_actions(
    stored: DataFrame | None, accepted_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return each accepted row's key, delivery date and the ``action`` that :func:`apply_deliveries` takes."""
    initial_state = record(row="stored", actions="CAST(array() AS array<string>)")

    def build_next_state(row_expr: str, action: str) -> str:
        return record(row=row_expr, actions=f"array_append(so_far.actions, '{action}')")

    merge_lambda = f"""(so_far, arrival) -> CASE
        WHEN so_far.row IS NULL THEN {build_next_state("arrival.row", "insert")}
        WHEN {_row_differs_expr(spec, "so_far.row", "arrival.row")} THEN {build_next_state("arrival.row", "update")}
        ELSE {build_next_state("so_far.row", "unchanged")} END"""
    zip_lambda = (
        f"(day, action) -> {record(**{DELIVERY_DATE_COLUMN: 'day'}, action='action')}"
    )
    actions_expr = f"zip_with(arrivals.{DELIVERY_DATE_COLUMN}, aggregate(arrivals, {initial_state}, {merge_lambda}).actions, {zip_lambda})"
    return _build_key_histories(stored, accepted_df, spec, "left").selectExpr(
        *spec.key, f"inline({actions_expr})"
    )


def find_corrections(accepted_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per value changed since the key's previous delivery, with old and new values as strings."""
    previous_row_expr = f"lag({_attributes_struct_expr(spec)}) OVER (PARTITION BY {identifiers(spec.key)} ORDER BY {DELIVERY_DATE_COLUMN})"
    redelivered_df = accepted_df.selectExpr(
        "*", f"{previous_row_expr} AS previous"
    ).filter("previous IS NOT NULL")
    unpivoted_values = explode_records(
        record(
            column_name=literal(name),
            old_value=f"string(previous.{name})",
            new_value=f"string({name})",
        )
        for name in spec.columns
        if name not in spec.key
    )
    return redelivered_df.select(
        *spec.key, DELIVERY_DATE_COLUMN, unpivoted_values
    ).filter("NOT old_value <=> new_value")


def _build_key_histories(
    stored: DataFrame | None, accepted_df: DataFrame, spec: TableSpec, how: str
) -> DataFrame:
    history_expr = f"sort_array(collect_list(struct({DELIVERY_DATE_COLUMN}, {_attributes_struct_expr(spec)} AS row)))"
    histories_df = accepted_df.groupBy(*spec.key).agg(
        *aliased_columns(arrivals=history_expr)
    )
    if stored is None:
        row_type = to_ddl({field.name: field.type for field in spec.attributes})
        return histories_df.selectExpr(
            "*", f"CAST(NULL AS struct<{row_type}>) AS stored"
        )
    return histories_df.join(
        _pack_attributes(stored, spec, "stored"), list(spec.key), how
    )


def _attributes_struct_expr(spec: TableSpec) -> str:
    return record(**{field.name: identifier(field.name) for field in spec.attributes})


def _pack_attributes(df: DataFrame, spec: TableSpec, alias: str) -> DataFrame:
    return df.selectExpr(*spec.key, f"{_attributes_struct_expr(spec)} AS {alias}")


def _unpack_attributes(
    df: DataFrame, spec: TableSpec, row_expr: str, *extra_columns: str
) -> DataFrame:
    return df.selectExpr(
        *spec.key, *extra_columns, f"inline(array({row_expr}))"
    ).selectExpr(*spec.columns, *extra_columns)


def _row_differs_expr(spec: TableSpec, old_row: str, new_row: str) -> str:
    return (
        "("
        + (
            " OR ".join(
                _field_differs_expr(field, old_row, new_row)
                for field in spec.attributes
            )
            or "false"
        )
        + ")"
    )


def _field_differs_expr(field: Field, old_row: str, new_row: str) -> str:
    old, new = (f"{row}.{identifier(field.name)}" for row in (old_row, new_row))
    if field.change is ChangeDetection.NULL_AS_BLANK:
        blank = "''" if field.type == "string" else "0"
        return f"coalesce({old}, {blank}) <> coalesce({new}, {blank})"
    if field.change is ChangeDetection.BOTH_PRESENT:
        return f"coalesce({old} <> {new}, false)"
    return f"NOT {old} <=> {new}"
