"""Data quality checks and profiling statistics for validating tables before loads and joins."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampType,
)

from tallyhouse.functions.dates import DATE_FORMATS, detect_date_format, parse_date
from tallyhouse.functions.sql import (
    Scalar,
    all_not_null,
    identifier,
    identifiers,
    literal,
    aliased_columns,
    explode_records,
    record,
)
from tallyhouse.functions.text import try_cast_text
from tallyhouse.operators.dedup import count_by_key
from tallyhouse.operators.joins import union_all
from tallyhouse.spec import Field, TableSpec

MAX_ERROR_EXAMPLES = 5


class KeyViolationError(ValueError):
    """Raised when rows to be merged have a null or duplicate key."""


class ForeignKey(NamedTuple):
    table: str
    column: str
    parent: str
    parent_column: str


def with_labels(rows: DataFrame, **labels: Scalar) -> DataFrame:
    """Prepend literal columns to ``rows``, such as the table name in a multi-table report."""
    return rows.select(
        *aliased_columns(**{name: literal(value) for name, value in labels.items()}),
        "*",
    )


def union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports that share a schema, labeling each with its ``table_name``."""
    return union_all(
        with_labels(report, table_name=name) for name, report in reports.items()
    )


def count_rows(rows: DataFrame) -> DataFrame:
    return rows.agg(*aliased_columns(row_count="count(*)"))


def lookup(rows: DataFrame, **key: Scalar) -> DataFrame:
    """Filter rows by a single or composite key, allowing predicate pushdown. Nulls never match."""
    if not key:
        raise ValueError("a lookup needs at least one key column")
    return rows.filter(
        " AND ".join(
            f"{identifier(name)} = {literal(value)}" for name, value in key.items()
        )
    )


def profile_date_formats(
    rows: DataFrame, column: str, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return each distinct date string in a column with its detected format, parsed date and row count."""
    value_counts = count_by_key(
        rows.select(*aliased_columns(date_text=identifier(column))), ["date_text"]
    )
    parsed_columns = aliased_columns(
        date_format=detect_date_format("date_text", formats),
        parsed_date=parse_date("date_text", formats),
    )
    return value_counts.select("date_text", *parsed_columns, "row_count")


def count_contract_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Count violations in raw rows per column and rule in a single pass, omitting rules that pass."""
    source_types = dict(rows.dtypes)
    count_exprs = ", ".join(
        record(
            column_name=literal(field.name),
            rule=literal(rule),
            violations=f"count_if({is_violation})",
        )
        for field in spec.fields
        for rule, is_violation in _build_column_rules(
            field, is_text=source_types[field.name] == "string"
        )
    )
    return (
        rows.agg(*aliased_columns(counts=f"array({count_exprs})"))
        .selectExpr("inline(counts)")
        .filter("violations > 0")
    )


def build_key_report(
    rows: DataFrame, key: Sequence[str], batch_column: str
) -> DataFrame:
    """Validate the primary key per batch, distinguishing exact duplicates from conflicting rows."""
    payload = f"struct({identifiers(name for name in rows.columns if name not in (*key, batch_column))})"
    key_stats = rows.groupBy(batch_column, *key).agg(
        *aliased_columns(
            copies="count(*)", conflicting=f"NOT min({payload}) <=> max({payload})"
        )
    )
    key_not_null = all_not_null(key)
    counts = aliased_columns(
        null_key_rows=f"sum(if({key_not_null}, 0, copies))",
        distinct_keys=f"count_if({key_not_null})",
        repeated_keys=f"count_if({key_not_null} AND copies > 1)",
        conflicting_keys=f"count_if({key_not_null} AND conflicting)",
    )
    return (
        key_stats.groupBy(batch_column)
        .agg(*counts)
        .selectExpr("*", "null_key_rows = 0 AND repeated_keys = 0 AS passed")
    )


def require_unique_keys(tables: Mapping[str, DataFrame], key: Sequence[str]) -> None:
    """Raise :class:`KeyViolationError` unless the key is non-null and unique within each table."""
    counts = union_table_reports(
        {name: count_by_key(df, key) for name, df in tables.items()}
    )
    if examples := counts.filter(f"row_count > 1 OR NOT {all_not_null(key)}").take(
        MAX_ERROR_EXAMPLES
    ):
        raise KeyViolationError(
            f"null or repeated keys, such as {[row.asDict() for row in examples]}"
        )


def compare_key_coverage(
    stored: DataFrame, feed: DataFrame, key: Sequence[str], period_column: str
) -> DataFrame:
    """Count the keys on each side and those missing from the other, per ``period_column`` (part of the key)."""
    combined = union_all(
        [
            with_labels(stored.select(*key), fed=False),
            with_labels(feed.select(*key), fed=True),
        ]
    )
    presence_flags = aliased_columns(
        in_stored="bool_or(NOT fed)", in_feed="bool_or(fed)"
    )
    keys = combined.filter(all_not_null(key)).groupBy(*key).agg(*presence_flags)
    counts = aliased_columns(
        stored_keys="count_if(in_stored)",
        feed_keys="count_if(in_feed)",
        missing_keys="count_if(NOT in_stored)",
        stored_only_keys="count_if(NOT in_feed)",
    )
    return keys.groupBy(period_column).agg(*counts)


def count_row_changes(
    before: DataFrame, after: DataFrame, group_column: str
) -> DataFrame:
    """Count the rows before and after a change, and those added and removed, per ``group_column``.

    Rows are compared on all columns and duplicates count, so an update is one addition and one removal.
    """
    combined = union_all(
        [with_labels(before, _is_new=False), with_labels(after, _is_new=True)]
    )
    occurrences = combined.groupBy(*after.columns).agg(
        *aliased_columns(_old="count_if(NOT _is_new)", _new="count_if(_is_new)")
    )
    counts = aliased_columns(
        rows_before="sum(_old)",
        rows_after="sum(_new)",
        rows_added="sum(greatest(_new - _old, 0))",
        rows_removed="sum(greatest(_old - _new, 0))",
    )
    return occurrences.groupBy(group_column).agg(*counts)


def find_orphan_ids(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return foreign key values that have no parent row, with the number of rows referencing each.

    All parent and foreign keys are checked in one aggregation, which is cheaper than a join per key.
    """
    parents = sorted({(fk.parent, fk.parent_column) for fk in foreign_keys})

    def select_ids(
        table: str, column: str, parent_index: int, fk_index: int
    ) -> DataFrame:
        return tables[table].selectExpr(
            f"{parent_index} AS parent",
            f"{column} AS missing_rk",
            f"{fk_index} AS source",
        )

    parent_ids = [
        select_ids(*parent, index, -1) for index, parent in enumerate(parents)
    ]
    referenced_ids = [
        select_ids(
            fk.table, fk.column, parents.index((fk.parent, fk.parent_column)), index
        )
        for index, fk in enumerate(foreign_keys)
    ]
    count_exprs = ", ".join(
        record(
            table_name=literal(fk.table),
            column_name=literal(fk.column),
            row_count=f"count_if(source = {index})",
        )
        for index, fk in enumerate(foreign_keys)
    )
    grouped_ids = (
        union_all([*parent_ids, *referenced_ids])
        .filter("missing_rk IS NOT NULL")
        .groupBy("parent", "missing_rk")
    )
    orphans = grouped_ids.agg(
        *aliased_columns(is_held="bool_or(source < 0)", tallies=f"array({count_exprs})")
    ).filter("NOT is_held")
    orphan_counts = orphans.selectExpr("missing_rk", "inline(tallies)").filter(
        "row_count > 0"
    )
    return orphan_counts.select("table_name", "column_name", "missing_rk", "row_count")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus empty count and max length for strings."""
    encoded_values = union_all(
        df.select(
            explode_records(
                _encode_value_expr(table_id, column_id, field)
                for column_id, field in enumerate(df.schema)
            )
        )
        for table_id, df in enumerate(tables.values())
    )
    value_counts = encoded_values.groupBy(
        "table_id", "column_id", "number", "text"
    ).agg(*aliased_columns(cells="count(*)"))
    is_null = "number IS NULL AND text IS NULL"
    statistics = value_counts.groupBy("table_id", "column_id").agg(
        *aliased_columns(
            row_count="sum(cells)",
            null_count=f"sum(if({is_null}, cells, 0))",
            distinct_count=f"count_if(NOT ({is_null}))",
            empty_count="sum(if(text = '', cells, 0))",
            max_length="max(length(text))",
        )
    )
    # Left join from the column metadata so that columns of empty tables are also reported.
    metadata_values = ", ".join(
        f"({table_id}, {column_id}, {literal(name)}, {literal(field.name)}, {isinstance(field.dataType, StringType)})"
        for table_id, (name, df) in enumerate(tables.items())
        for column_id, field in enumerate(df.schema)
    )
    column_metadata = encoded_values.sparkSession.sql(
        f"VALUES {metadata_values} AS t(table_id, column_id, table_name, column_name, is_text)"
    )
    counts = {
        name: f"coalesce({name}, 0)"
        for name in ("row_count", "null_count", "distinct_count")
    }
    return column_metadata.join(statistics, ["table_id", "column_id"], "left").select(
        "table_name",
        "column_name",
        *aliased_columns(
            **counts, empty_count="if(is_text, coalesce(empty_count, 0), NULL)"
        ),
        "max_length",
    )


def _encode_value_expr(table_id: int, column_id: int, field: StructField) -> str:
    """Build a SQL struct that encodes a value of any type as a bigint or string, preserving distinctness."""
    column = identifier(field.name)
    data_type = field.dataType
    number = text = "NULL"
    if isinstance(data_type, IntegralType):
        number = column
    elif isinstance(data_type, DateType):
        number = f"unix_date({column})"
    elif isinstance(data_type, TimestampType):
        number = f"unix_micros({column})"
    elif isinstance(data_type, DecimalType) and data_type.precision <= 18:
        number = f"{column} * {10**data_type.scale}"
    else:
        text = column
    return record(
        table_id=str(table_id),
        column_id=str(column_id),
        number=f"CAST({number} AS BIGINT)",
        text=f"CAST({text} AS STRING)",
    )


def _build_column_rules(field: Field, is_text: bool) -> Iterator[tuple[str, str]]:
    column = identifier(field.name)
    if field.required:
        yield "required", (
            f"coalesce({column}, '') = ''" if is_text else f"{column} IS NULL"
        )
    if field.max_length is not None:
        yield "too_long", f"length({column}) > {field.max_length}"
    if is_text and field.type != "string":
        rule = "bad_date" if field.type == "date" else "bad_type"
        yield rule, f"{column} <> '' AND {try_cast_text(column, field.type)} IS NULL"
