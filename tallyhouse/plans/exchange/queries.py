"""Exports and imports run on a directory of extracts; each returns the data as its consumer would read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.quality import profile_columns
from tallyhouse.period import Period
from tallyhouse.plans.balances.jobs import BALANCES_TABLE
from tallyhouse.plans.clients.jobs import CLIENT_MART
from tallyhouse.plans.exchange.jobs import (
    get_import_table_name,
    export_table,
    import_table,
)
from tallyhouse.plans.ledger.jobs import FORM_101, backfill_form_101
from tallyhouse.plans.ledger.queries import JANUARY
from tallyhouse.plans.loading.detail import RawDetail
from tallyhouse.sources.csv_files import EXCHANGE_DIALECT, read_by_name
from tallyhouse.sources.extracts import read_extract, store_extract
from tallyhouse.sources.jdbc import Database, replace_rows, scan_table
from tallyhouse.sources.scratch import is_local_mode, create_scratch_folder
from tallyhouse.sources.warehouse import Warehouse, clone_empty

EMBEDDED_DATABASE = "jdbc:derby:memory:tallyhouse;create=true"


def form_101_export(
    spark: SparkSession, data_dir: str, month: Period = JANUARY
) -> DataFrame:
    """Export Form 101 to CSV and read it back as string columns."""
    warehouse = Warehouse.temporary(spark)
    form = backfill_form_101(warehouse, RawDetail.of_folder(spark, data_dir), month)
    export_dir = export_table(
        spark, warehouse.folder, FORM_101, create_scratch_folder(spark, "export")
    )
    return read_by_name(spark, export_dir, form.schema.names, EXCHANGE_DIALECT)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily balances to CSV and read them back as string columns."""
    warehouse = Warehouse.temporary(spark)
    balances = store_extract(warehouse, data_dir, "rd_account_balance", BALANCES_TABLE)
    export_dir = export_table(
        spark, warehouse.folder, BALANCES_TABLE, create_scratch_folder(spark, "export")
    )
    return read_by_name(spark, export_dir, balances.schema.names, EXCHANGE_DIALECT)


def empty_clone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the client mart and of an empty clone with the same schema."""
    warehouse = Warehouse.temporary(spark)
    mart = store_extract(warehouse, data_dir, "dm_client", CLIENT_MART)
    clone = clone_empty(warehouse, CLIENT_MART, get_import_table_name(CLIENT_MART))
    return profile_columns(
        {table.name: spark.read.parquet(table.folder) for table in (mart, clone)}
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the client mart through CSV into an empty clone. Lossless except that empty strings become null."""
    warehouse = Warehouse.temporary(spark)
    store_extract(warehouse, data_dir, "dm_client", CLIENT_MART)
    export_dir = export_table(
        spark, warehouse.folder, CLIENT_MART, create_scratch_folder(spark, "export")
    )
    import_table(spark, warehouse.folder, CLIENT_MART, export_dir)
    return warehouse.table(get_import_table_name(CLIENT_MART)).read()


def jdbc_table_io(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the distinct rows of the balance feed to a database table and read them back.

    If ``database`` is omitted, the session's ``spark.tallyhouse.jdbc.url`` is used. If that is also
    unset, a local session falls back to an in-memory database visible only to its own process.
    """
    database = database or Database.of_session(
        spark, EMBEDDED_DATABASE if is_local_mode(spark) else None
    )
    replace_rows(
        read_extract(spark, data_dir, "ft_balance_f").distinct(),
        database,
        "stage_ft_balance_f",
    )
    return scan_table(spark, database, "stage_ft_balance_f", split_by="account_rk")
