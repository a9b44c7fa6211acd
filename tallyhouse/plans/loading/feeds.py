"""Read the CSV files that source systems write to the landing directory.

::

    <feeds>/<table>.csv                           one flat file
    <feeds>/<table>/*.csv                         the same data split across several files
    <feeds>/<table>/load_date=2018-01-01/*.csv    one dated delivery of a keyed table

For a keyed table, the flat files form an additional delivery, dated by their latest modification date in UTC.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal, aliased_columns
from tallyhouse.operators.conform import conform_or_fail
from tallyhouse.operators.merge import DELIVERY_DATE_COLUMN
from tallyhouse.sources.csv_files import (
    OTHER_FIELDS,
    SOURCE_FILE,
    Dialect,
    FeedLayoutError,
    read_by_name,
    read_files,
)
from tallyhouse.sources.files import FileEntry, HadoopFileSystem
from tallyhouse.spec import TableSpec


def read_typed_csv(
    spark: SparkSession, path: str, types: Mapping[str, str], dialect: Dialect
) -> DataFrame:
    """Read the declared columns of a CSV file or folder by header name. A value of the wrong type fails the read."""
    return conform_or_fail(read_by_name(spark, path, types, dialect), types)


class Feed:
    """A snapshot of one table's source file listing. Columns are read as strings, by header name.

    Raises ``FeedLayoutError`` if neither a file nor a folder exists. An empty folder means there are no deliveries.
    """

    def __init__(
        self, spark: SparkSession, feed_dir: str, spec: TableSpec, dialect: Dialect
    ) -> None:
        self.spec = spec
        self._spark = spark
        self._dialect = dialect
        fs = HadoopFileSystem(spark, feed_dir)
        folder = f"{feed_dir}/{spec.table}"
        self._flat = [
            entry
            for path in (f"{folder}.csv", f"{folder}.csv.gz", folder)
            for entry in fs.entries(path)
        ]
        if not (self._flat or fs.exists(folder)):
            raise FeedLayoutError(
                f"there is neither a folder {folder} nor a file {folder}.csv"
            )
        subfolders = set(fs.names(folder)) - {entry.name for entry in self._flat}
        self._deliveries = {
            _parse_delivery_date(folder, name): fs.entries(f"{folder}/{name}")
            for name in subfolders
        }
        modified_dates = (
            datetime.fromtimestamp(entry.modified / 1000, timezone.utc).date()
            for entry in self._flat
        )
        self._flat_day = max(modified_dates, default=None)
        if self._flat:
            self._deliveries.setdefault(self._flat_day, []).extend(self._flat)

    def delivery_dates(self) -> list[date]:
        return sorted(self._deliveries)

    def read_extract(self) -> DataFrame:
        """Read the flat files, combining their undeclared columns into ``other_fields``."""
        return self._read(self._flat).drop(SOURCE_FILE)

    def read_deliveries(self, days: Iterable[date]) -> DataFrame:
        """Read the deliveries for the given dates and add ``load_date`` to each record."""
        raw_df = self._read(entry for day in days for entry in self._deliveries[day])
        partition_value_expr = f"split_part(split_part({SOURCE_FILE}, '/', -2), '{DELIVERY_DATE_COLUMN}=', 2)"
        date_expr = f"coalesce(try_cast({partition_value_expr} AS date), {literal(self._flat_day)})"
        return raw_df.select(
            "*", *aliased_columns(**{DELIVERY_DATE_COLUMN: date_expr})
        ).drop(OTHER_FIELDS, SOURCE_FILE)

    def fingerprint(self, day: date | None = None) -> str:
        """Return a hash that changes whenever a file in the delivery or extract is added, removed or rewritten."""
        entries = [
            (entry.name, entry.size, entry.modified)
            for entry in (self._deliveries[day] if day else self._flat)
        ]
        return hashlib.sha256(repr(entries).encode()).hexdigest()

    def _read(self, entries: Iterable[FileEntry]) -> DataFrame:
        if not (paths := [entry.path for entry in entries if entry.size]):
            raise FeedLayoutError(f"there are no CSV files for {self.spec.table}")
        return read_files(self._spark, paths, self.spec.columns, self._dialect)


def _parse_delivery_date(folder: str, name: str) -> date:
    if not re.fullmatch(rf"{DELIVERY_DATE_COLUMN}=\d{{4}}-\d\d-\d\d", name):
        raise FeedLayoutError(
            f"{folder}/{name} is not named like {DELIVERY_DATE_COLUMN}=2018-01-01"
        )
    return date.fromisoformat(name.partition("=")[2])
