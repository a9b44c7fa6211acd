"""Merge a refill feed into stored deals or products. Either side may contain duplicate keys."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import all_not_null
from tallyhouse.operators.conform import (
    UNPARSEABLE_COLUMN,
    conform,
    is_loadable,
    get_rejected_rows,
)
from tallyhouse.operators.dedup import deduplicate_by_key
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.merge import DELIVERY_DATE_COLUMN, upsert
from tallyhouse.operators.quality import with_labels
from tallyhouse.sources.extracts import read_extract
from tallyhouse.spec import TableSpec


class Refill(NamedTuple):
    """A table's unmodified stored rows and the conformed rows of its refill feed."""

    spec: TableSpec
    stored: DataFrame
    feed: DataFrame

    @classmethod
    def of_extract(cls, spark: SparkSession, data_dir: str, spec: TableSpec) -> Refill:
        """Read the table's extract and split it into stored and feed rows on the ``from_feed`` flag."""
        extract = read_extract(spark, data_dir, get_extract_name(spec))
        stored = extract.filter("NOT from_feed")
        feed = extract.filter("from_feed")
        return cls(spec, stored.select(*spec.columns), conform(feed, spec.types))

    def without_stored(self) -> Refill:
        return self._replace(stored=self.stored.limit(0))

    def one_per_key(self) -> tuple[DataFrame, DataFrame]:
        """Return the stored and feed rows eligible for the merge, each deduplicated by key."""
        spec = self.spec
        valid_inputs = self.stored.filter(all_not_null(spec.key)), self.feed.filter(
            is_loadable(spec)
        ).select(*spec.columns)
        stored, feed = (
            deduplicate_by_key(df, spec.key, spec.greatest_wins) for df in valid_inputs
        )
        return stored, feed

    def merged(self) -> DataFrame:
        return upsert(*self.one_per_key(), self.spec)

    def rejected(self) -> DataFrame:
        """Return the stored and feed rows that cannot be merged, with their ``origin`` and ``reject_reason``."""
        stored = self.stored.selectExpr(
            *self.spec.columns, f"CAST(NULL AS STRING) AS {UNPARSEABLE_COLUMN}"
        )
        labeled_inputs = with_labels(stored, origin="stored"), with_labels(
            self.feed.select(*stored.columns), origin="feed"
        )
        return get_rejected_rows(union_all(labeled_inputs), self.spec)


def get_extract_name(spec: TableSpec) -> str:
    return spec.name.replace(".", "_")


def read_currency_name_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger's currency feed, renaming its columns to match the currency lookup table."""
    return read_extract(spark, data_dir, "md_currency_d").selectExpr(
        "currency_code AS currency_cd",
        "code_iso_char AS currency_name",
        "data_actual_date AS effective_from_date",
        "data_actual_end_date AS effective_to_date",
        DELIVERY_DATE_COLUMN,
    )
