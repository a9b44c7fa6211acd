"""Client data cleansing and reports computed from a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import dedup
from tallyhouse.plans.clients.history import CLIENT_VERSION_KEY, build_segment_history
from tallyhouse.plans.clients.identity import resolve_identity_groups
from tallyhouse.plans.clients.jobs import CLIENT_MART, clean_client_mart
from tallyhouse.sources.extracts import read_extract, store_extract
from tallyhouse.sources.warehouse import Warehouse

CLIENT_EXTRACT = "dm_client"


def dedup_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate versions from the stored client mart and return it."""
    warehouse = Warehouse.temporary(spark)
    store_extract(warehouse, data_dir, CLIENT_EXTRACT, CLIENT_MART)
    return clean_client_mart(spark, warehouse.folder)


def surplus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client mart's duplicate rows for review before deletion."""
    return dedup.get_duplicate_rows(
        read_extract(spark, data_dir, CLIENT_EXTRACT), CLIENT_VERSION_KEY
    )


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct client rows with their counts in ``copies``. Exact duplicates need no tiebreaker."""
    return dedup.deduplicate_with_counts(read_extract(spark, data_dir, CLIENT_EXTRACT))


def rebuild_client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each client's segment history without gaps, overlaps or redundant versions."""
    return build_segment_history(read_extract(spark, data_dir, CLIENT_EXTRACT))


def client_identity_groups(
    spark: SparkSession, data_dir: str, most_holders: int = 50
) -> DataFrame:
    """Group client IDs that belong to the same person by matching document and phone numbers."""
    return resolve_identity_groups(
        read_extract(spark, data_dir, CLIENT_EXTRACT), most_holders
    )
