"""Deduplication job for the client mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.dedup import deduplicate_by_key
from tallyhouse.plans.clients.history import CLIENT_VERSION_KEY
from tallyhouse.sources.audit import AuditLog
from tallyhouse.sources.warehouse import Warehouse

CLIENT_MART = "dm.client"


def clean_client_mart(
    spark: SparkSession,
    warehouse_dir: str,
    table_name: str = CLIENT_MART,
    run_id: str | None = None,
) -> DataFrame:
    """Deduplicate the stored mart, keeping one intact row per client and start date, and return it."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(table_name)
    with AuditLog(warehouse, "clean_client_mart", run_id).step(
        "remove_duplicate_clients"
    ):
        table.replace(deduplicate_by_key(table.read(), CLIENT_VERSION_KEY))
    return table.read()
