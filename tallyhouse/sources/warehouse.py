"""Warehouse tables stored as plain Parquet folders, which any reader can open by path::

    <warehouse>/<layer>/<table>/*.parquet
    <warehouse>/<layer>/<table>/on_date_day=2018-01-31/*.parquet

Every write is staged and then published, so an interrupted job leaves the table unchanged. Replaced
files are moved to ``<warehouse>/replaced``, where cleanup is left to a retention policy.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import to_ddl
from tallyhouse.session import with_settings
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.publish import Publisher
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.spec import Partitioning, TableSpec

TableMetadata = Mapping[str, Any]
Days = Iterable[date | None]

# The only metadata key that is reset by the next write, because it describes the table's current contents.
STATE = "state"

_METADATA_FILE = "_notes.json"
# A zero-row file stores the schema, even for an empty table. Partitioned tables keep it in a dedicated partition.
_COLUMNS = "columns.parquet"
_COLUMNS_LABEL = "none"
# A task only falls back to sorting by partition once this many files are open, so two partitions need no sort.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


class MissingTableError(LookupError):
    """The table was never written, or was dropped."""


class Warehouse:
    """A folder of tables named ``layer.table``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.files = HadoopFileSystem(spark, self.folder)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse for trial runs that exists for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        """Return the named table. ``partitioning`` is applied on every full-table write."""
        return Table(self, name, partitioning)

    def declared(self, spec: TableSpec) -> Table:
        """Return the table defined by ``spec``, creating an empty one if it does not exist."""
        table = self.table(spec.name, spec.partitioning)
        if not table.exists():
            table.create(StructType.fromDDL(to_ddl(spec.types)))
        return table


class Table:
    """A stored table. Concurrent writers are not supported.

    ``notes`` is key-value metadata committed together with the data. Each entry persists until a later
    write sets the same key. Jobs record their progress there so they can resume reliably after a restart.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, partitioning: Partitioning | None
    ) -> None:
        self.name = name
        self.folder = f"{warehouse.folder}/{name.replace('.', '/')}"
        self._spark = warehouse.spark
        self._files = warehouse.files
        self._wanted_partitioning = partitioning
        self._publisher = Publisher(
            self._files, self.folder, f"{warehouse.folder}/replaced/{name}"
        )

    def exists(self) -> bool:
        self._publisher.settle()
        return self._files.exists(self.folder)

    def is_blank(self) -> bool:
        """Return True if no rows were ever written, so an initial load can skip comparing with existing data."""
        return not self.exists() or self._files.count(self.folder) == len(
            [_COLUMNS, _METADATA_FILE]
        )

    @property
    def schema(self) -> StructType:
        if not self.exists():
            raise MissingTableError(f"there is no table {self.name} in {self.folder}")
        schema_file = pa.BufferReader(
            self._files.read(_get_schema_file_path(self.folder, self.partitioning))
        )
        return from_arrow_schema(pq.read_schema(schema_file), prefer_timestamp_ntz=True)

    @property
    def notes(self) -> dict[str, Any]:
        return (
            json.loads(self._files.read(f"{self.folder}/{_METADATA_FILE}"))
            if self.exists()
            else {}
        )

    @property
    def partitioning(self) -> Partitioning | None:
        if not self.exists():
            return self._wanted_partitioning
        schema_partitions = self._files.matching(self.folder, f"*={_COLUMNS_LABEL}")
        return (
            Partitioning.of_folder(schema_partitions[0]) if schema_partitions else None
        )

    def read(self, days: Days | None = None) -> DataFrame:
        """Read all rows, or only the partitions for ``days``. Consume the result before they are overwritten."""
        reader = self._spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if days is None or not (partitioning := self.partitioning):
            return reader.parquet(self.folder)
        paths = (
            f"{self.folder}/{partition}"
            for partition in sorted(set(map(partitioning.folder, days)))
        )
        return reader.parquet(*filter(self._files.exists, paths))

    def missing_days(self, days: Iterable[date]) -> list[date]:
        """Return the ``days`` whose partition was never written. An empty partition does not count as missing."""
        partitioning = self.partitioning
        return [
            day
            for day in days
            if not self._files.exists(f"{self.folder}/{partitioning.folder(day)}")
        ]

    def days_of(self, df: DataFrame) -> list[date | None] | None:
        """Return the distinct partitioning dates in ``df``, or None if this table is not partitioned."""
        if partitioning := self.partitioning:
            return [
                day for (day,) in df.select(partitioning.column).distinct().collect()
            ]
        return None

    def create(self, schema: StructType) -> None:
        """Create an empty table with ``schema`` and no metadata, replacing any existing table."""
        partitioning = self._wanted_partitioning or self.partitioning
        with self._publisher.change() as staging_dir:
            self._write_columns(staging_dir, schema, partitioning)
            self._files.write(f"{staging_dir}/{_METADATA_FILE}", b"{}")

    def replace(
        self,
        df: DataFrame,
        days: Days | None = None,
        notes: TableMetadata | None = None,
    ) -> None:
        """Overwrite the table, or only the partitions for ``days``, emptying those with no rows in ``df``."""
        if days is None:
            self._change(
                df, self._wanted_partitioning or self.partitioning, notes, is_whole=True
            )
        elif partitioning := self.partitioning:
            self._change(
                df,
                partitioning,
                notes,
                not self.exists(),
                set(map(partitioning.folder, days)),
            )
        else:
            raise ValueError(
                f"{self.name} is not stored by date, so single days of it cannot be replaced"
            )

    def replace_apart(self, df: DataFrame, flag_column: str) -> None:
        """Overwrite the table, writing separate files for each value of the non-null boolean ``flag_column``.

        Reads that filter on the flag can then skip non-matching files using Parquet statistics.
        """
        self._change(df, None, None, is_whole=True, apart=flag_column)

    def append(self, df: DataFrame, notes: TableMetadata | None = None) -> None:
        self._change(df, self.partitioning, notes, is_whole=not self.exists())

    def drop(self) -> None:
        """Drop the table if it exists."""
        if self.exists():
            with self._publisher.change():
                pass

    def _change(
        self,
        df: DataFrame,
        partitioning: Partitioning | None,
        notes: TableMetadata | None,
        is_whole: bool,
        partitions: set[str] | None = None,
        apart: str | None = None,
    ) -> None:
        if (
            not is_whole
            and (stored_schema := self.schema.simpleString())
            != df.schema.simpleString()
        ):
            raise ValueError(
                f"{self.name} holds {stored_schema}, not {df.schema.simpleString()}"
            )
        with self._publisher.change(
            None if is_whole else [*(partitions or ()), _METADATA_FILE]
        ) as staging_dir:
            self._write(
                staging_dir,
                df,
                partitioning,
                partitions is not None and len(partitions) == 1,
                apart,
            )
            if partitions is not None:
                if unexpected_partitions := sorted(
                    set(self._files.names(staging_dir)) - partitions
                ):
                    raise ValueError(
                        f"rows for {self.name} lie outside the days being replaced: {unexpected_partitions}"
                    )
                for partition in partitions:
                    self._files.make_folder(f"{staging_dir}/{partition}")
            if is_whole:
                self._write_columns(staging_dir, df.schema, partitioning)
            self._files.write(
                f"{staging_dir}/{_METADATA_FILE}",
                json.dumps({**self.notes, STATE: None, **(notes or {})}).encode(),
            )

    def _write(
        self,
        staging_dir: str,
        df: DataFrame,
        partitioning: Partitioning | None,
        is_single_partition: bool,
        apart: str | None,
    ) -> None:
        if apart:
            labelled_df = df.selectExpr("*", f"{apart} AS {apart}_rows")
            with_settings(labelled_df, _CONCURRENT_WRITER_SETTINGS).write.partitionBy(
                f"{apart}_rows"
            ).parquet(staging_dir)
            return
        if partitioning is None:
            df.write.parquet(staging_dir)
            return
        labelled_df = df.selectExpr(
            "*", f"{partitioning.label_sql} AS {partitioning.name}"
        )
        # Rebalance to avoid small files from every task writing every partition: small partitions get one file
        # and large ones are split across tasks. Sorting by date enables data skipping within monthly partitions.
        rebalanced_df = (
            labelled_df
            if is_single_partition
            else labelled_df.hint("rebalance", partitioning.name)
        )
        sorted_df = rebalanced_df.sortWithinPartitions(
            partitioning.name, partitioning.column
        )
        sorted_df.write.partitionBy(partitioning.name).parquet(staging_dir)

    def _write_columns(
        self, staging_dir: str, schema: StructType, partitioning: Partitioning | None
    ) -> None:
        buffer = pa.BufferOutputStream()
        pq.write_table(to_arrow_schema(schema.toNullable()).empty_table(), buffer)
        self._files.write(
            _get_schema_file_path(staging_dir, partitioning),
            buffer.getvalue().to_pybytes(),
        )


def copy_table(warehouse: Warehouse, source: str, target: str) -> Table:
    """Overwrite ``target`` with a full, independent copy of ``source``, for backup or restore."""
    source_table = warehouse.table(source)
    target_table = warehouse.table(target, source_table.partitioning)
    target_table.replace(source_table.read())
    return target_table


def clone_empty(warehouse: Warehouse, source: str, target: str) -> Table:
    """Drop ``target`` and recreate it as an empty table with the schema of ``source``."""
    if source == target:
        raise ValueError(f"cloning {source} onto itself would empty it")
    source_table = warehouse.table(source)
    empty_df = source_table.read().limit(0)
    target_table = warehouse.table(target, source_table.partitioning)
    target_table.drop()
    target_table.replace(empty_df)
    return target_table


def _get_schema_file_path(folder: str, partitioning: Partitioning | None) -> str:
    return (
        f"{folder}/{partitioning.name}={_COLUMNS_LABEL}/{_COLUMNS}"
        if partitioning
        else f"{folder}/{_COLUMNS}"
    )
