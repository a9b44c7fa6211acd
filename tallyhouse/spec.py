"""Declarative specifications for warehouse tables.

These classes define each table's columns, primary key, constraints and change detection rules,
so all tables can share the same validation and merge logic.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from enum import Enum, auto


class ChangeDetection(Enum):
    """How an incoming value is compared with the stored value to detect a change."""

    NULL_SAFE = auto()
    """Every difference is a change; null equals only null."""

    NULL_AS_BLANK = auto()
    """Null equals 0 or an empty string, so a feed that alternates between them triggers no updates."""

    BOTH_PRESENT = auto()
    """Only non-null values are compared; a change to or from null does not trigger an update by itself."""


@dataclass(frozen=True)
class Field:
    """A column with its Spark SQL type and validation rules."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    change: ChangeDetection = ChangeDetection.NULL_SAFE


@dataclass(frozen=True)
class Partitioning:
    """Partitions a table by the ``day`` or ``month`` of a date column, into folders like ``on_date_month=2018-01``."""

    column: str
    unit: str

    UNDATED = "undated"
    LABEL_LENGTHS = {"day": len("yyyy-MM-dd"), "month": len("yyyy-MM")}

    @classmethod
    def by_day(cls, column: str) -> Partitioning:
        return cls(column, "day")

    @classmethod
    def by_month(cls, column: str) -> Partitioning:
        return cls(column, "month")

    @classmethod
    def of_folder(cls, folder: str) -> Partitioning:
        return cls(*folder.partition("=")[0].rsplit("_", 1))

    @property
    def name(self) -> str:
        """The name of the derived partition column. The source date column is kept in the data files."""
        return f"{self.column}_{self.unit}"

    def folder(self, day: date | None) -> str:
        return f"{self.name}={day.isoformat()[: self.LABEL_LENGTHS[self.unit]] if day else self.UNDATED}"

    @property
    def label_sql(self) -> str:
        return f"coalesce(left(CAST({self.column} AS STRING), {self.LABEL_LENGTHS[self.unit]}), '{self.UNDATED}')"


@dataclass(frozen=True)
class Validity:
    """The entity key and validity interval columns of a versioned (SCD Type 2) table.

    A version is valid from ``start`` to ``end`` inclusive. A null end is open-ended, and a version with
    a null start is never valid. When versions overlap, the one with the latest start takes precedence.
    """

    entity: str
    start: str
    end: str


@dataclass(frozen=True)
class TableSpec:
    """A table's qualified name (``layer.table``), ordered columns and primary key.

    For feeds that allow duplicate keys, ``greatest_wins`` names the column used to deduplicate them:
    the row with the greatest value is kept.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    greatest_wins: str | None = None

    def __post_init__(self) -> None:
        required = {field.name for field in self.fields if field.required}
        if nullable_keys := [column for column in self.key if column not in required]:
            raise ValueError(
                f"key columns of {self.name} must be required fields: {nullable_keys}"
            )

    @property
    def table(self) -> str:
        """The table name without its layer prefix."""
        return self.name.rpartition(".")[2]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def attributes(self) -> list[Field]:
        """The non-key fields."""
        return [field for field in self.fields if field.name not in self.key]
