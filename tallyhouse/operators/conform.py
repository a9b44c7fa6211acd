"""Conform incoming rows to a table's declared schema and report reject reasons for invalid rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import (
    aliased_columns_eval_once,
    identifier,
    literal,
    aliased_columns,
)
from tallyhouse.functions.text import try_cast_text
from tallyhouse.spec import TableSpec

UNPARSEABLE_COLUMN = "unreadable"
REJECT_REASON_COLUMN = "reject_reason"
LOADABLE_COLUMN = "loadable"


def conform(
    df: DataFrame, target_types: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the columns in ``target_types``. Empty strings become null and ``keep`` columns pass through.

    Unparseable strings also become null, but are recorded as ``column=text`` in the added
    ``unreadable`` column, which is null for rows without parse errors.
    """
    source_types = dict(df.dtypes)
    cast_exprs = {
        name: _cast(name, source_types, target_type)
        for name, target_type in target_types.items()
    }
    error_exprs = [UNPARSEABLE_COLUMN] if UNPARSEABLE_COLUMN in source_types else []
    parsed_aliases = {
        name: f"_parsed{index}"
        for index, name in enumerate(_parsed_columns(source_types, target_types))
    }
    if parsed_aliases:
        df = df.select(
            "*",
            aliased_columns_eval_once(
                **{alias: cast_exprs[name] for name, alias in parsed_aliases.items()}
            ),
        )
    for name, alias in parsed_aliases.items():
        column = identifier(name)
        error_exprs.append(
            f"if({column} <> '' AND {alias} IS NULL, {literal(name + '=')} || {column}, NULL)"
        )
    error_summary = (
        f"nullif(concat_ws('; ', {', '.join(error_exprs)}), '')"
        if error_exprs
        else "CAST(NULL AS STRING)"
    )
    return df.select(
        *aliased_columns(**cast_exprs | parsed_aliases),
        *keep,
        *aliased_columns(**{UNPARSEABLE_COLUMN: error_summary}),
    )


def conform_or_fail(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast columns like :func:`conform`, but fail the job when it evaluates an unparseable string."""
    source_types = dict(df.dtypes)
    cast_exprs = {
        name: _cast(name, source_types, target_type)
        for name, target_type in target_types.items()
    }
    for name in _parsed_columns(source_types, target_types):
        column = identifier(name)
        error_message = (
            f"{literal(f'{name} is not a valid {target_types[name]}: ')} || {column}"
        )
        cast_exprs[name] = (
            f"coalesce({cast_exprs[name]}, if({column} <> '', raise_error({error_message}), NULL))"
        )
    return df.select(*aliased_columns(**cast_exprs))


def is_loadable(spec: TableSpec) -> str:
    """Build a SQL predicate for conformed rows that pass the parsing, required-field and length checks."""
    return "(" + " AND ".join(condition for _, condition in _row_rules(spec)) + ")"


def reject_reason(spec: TableSpec) -> str:
    """Build a SQL expression for the first rule a conformed row fails (e.g. ``missing:account_rk``), or null."""
    branches = (
        f"WHEN NOT {condition} THEN {literal(reason)}"
        for reason, condition in _row_rules(spec)
    )
    return f"CASE {' '.join(branches)} END"


def get_rejected_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the conformed rows that fail validation, each with its ``reject_reason``."""
    return df.filter(f"NOT {is_loadable(spec)}").selectExpr(
        "*", f"{reject_reason(spec)} AS {REJECT_REASON_COLUMN}"
    )


def _row_rules(spec: TableSpec) -> Iterator[tuple[str, str]]:
    yield "unreadable_value", f"({UNPARSEABLE_COLUMN} IS NULL)"
    for field in spec.fields:
        column = identifier(field.name)
        if field.required:
            yield f"missing:{field.name}", f"({column} IS NOT NULL)"
        if field.max_length is not None:
            yield f"too_long:{field.name}", f"(coalesce(length({column}), 0) <= {field.max_length})"


def _cast(name: str, source_types: Mapping[str, str], target_type: str) -> str:
    if name not in source_types:
        raise ValueError(
            f"the rows lack the column {name}; they have {list(source_types)}"
        )
    column = identifier(name)
    return (
        try_cast_text(column, target_type)
        if source_types[name] == "string"
        else f"CAST({column} AS {target_type})"
    )


def _parsed_columns(
    source_types: Mapping[str, str], target_types: Mapping[str, str]
) -> list[str]:
    return [
        name
        for name, target_type in target_types.items()
        if source_types[name] == "string" and target_type != "string"
    ]
