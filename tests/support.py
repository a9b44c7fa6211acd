"""Helpers shared by the tests."""

from __future__ import annotations

import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.extracts import SCHEMAS
from tallyhouse.sources.warehouse import Table


def jan(day: int) -> date:
    return date(2018, 1, day)


def jan_timestamp(
    day: int, hour: int = 12, minute: int = 0, second: int = 0
) -> datetime:
    return datetime(2018, 1, day, hour, minute, second, tzinfo=timezone.utc)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema or extract name. Decimal columns accept any numeric type."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))

    def coerce_value(field: pa.Field, value: object) -> object:
        return (
            Decimal(str(value))
            if value is not None and pa.types.is_decimal(field.type)
            else value
        )

    records = [
        {
            field.name: coerce_value(field, value)
            for field, value in zip(arrow_schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_extracts(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all twelve extracts as Parquet and return the directory. Extracts not in ``tables`` are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def bag(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, for comparisons that ignore order but count duplicates."""
    return Counter(to_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows))


def write_file(path: Path, text: str, encoding: str = "utf-8") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode(encoding))
    return str(path)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before_publishing(table_name: str) -> Iterator[None]:
    """Inject a crash between writing and publishing the table's rows, and assert that the enclosed job fails."""
    original_write = Table._write

    def write_then_crash(table: Table, *args: object) -> object:
        result = original_write(table, *args)
        if table.name == table_name:
            raise SimulatedCrash(f"stopped at {table_name}")
        return result

    with patch.object(Table, "_write", write_then_crash), pytest.raises(
        Exception, match=f"stopped at {table_name}"
    ):
        yield


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows output by its file scans. The plan must not contain shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match the SQL result. Only doubles are compared with a tolerance."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = Counter(to_tuples(actual))
    expected_rows = Counter(to_tuples(expected))
    unexpected, missing = (
        sorted(rows.elements(), key=_non_float_sort_key)
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert len(unexpected) == len(missing) and all(
        map(_rows_approx_equal, unexpected, missing)
    ), f"{len(unexpected)} unexpected rows such as {unexpected[:3]}; {len(missing)} missing rows such as {missing[:3]}"


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_approx_equal(one: tuple, other: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(one, other)
    )
