"""Helpers for writing Spark SQL expressions inside DataFrame code."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

Scalar = str | int | float | Decimal | date | datetime | None

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def aliased_columns(**expressions: str) -> list[Column]:
    """Turn ``name="expression"`` pairs into columns for ``select``, ``groupBy`` or ``agg``."""
    return [
        expr(f"{expression} AS {identifier(name)}")
        for name, expression in expressions.items()
    ]


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def identifiers(names: Iterable[str]) -> str:
    return ", ".join(map(identifier, names))


def literal(value: Scalar) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_LTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def literals(values: Iterable[Scalar]) -> str:
    return ", ".join(map(literal, values))


def is_in(expression: str, values: Iterable[Scalar]) -> str:
    """Build the predicate ``expression IN (values)``, or ``false`` if ``values`` is empty."""
    values_sql = literals(values)
    return f"({expression} IN ({values_sql}))" if values_sql else "false"


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all ``columns`` are non-null."""
    return (
        "("
        + (
            " AND ".join(f"{identifier(column)} IS NOT NULL" for column in columns)
            or "true"
        )
        + ")"
    )


def record(**fields: str) -> str:
    """Build a struct expression from ``name="expression"`` pairs."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def explode_records(records: Iterable[str]) -> Column:
    """Build a generator expression that explodes each input row into one row per struct."""
    return expr(f"inline(array({', '.join(records)}))")


def aliased_columns_eval_once(**expressions: str) -> Column:
    """Like :func:`aliased_columns`, but avoids re-evaluating expensive expressions.

    Spark inlines a regular column's expression into every downstream filter that references it. These
    columns come from a single-row generator, which blocks that predicate pushdown.
    """
    return explode_records([record(**expressions)])


def to_ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{identifier(name)} {type_}" for name, type_ in types.items())
