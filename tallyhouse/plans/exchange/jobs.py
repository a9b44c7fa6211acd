"""Jobs that export and import warehouse tables via CSV or JDBC. Exported CSVs may be edited before reimport."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyhouse.operators.conform import conform_or_fail
from tallyhouse.sources.audit import AuditLog
from tallyhouse.sources.csv_files import export_csv, read_by_position
from tallyhouse.sources.jdbc import Database, replace_rows, scan_table
from tallyhouse.sources.warehouse import Warehouse, clone_empty


def get_import_table_name(table_name: str) -> str:
    """Return the target table name for an import of ``table_name``."""
    return f"{table_name}_v2"


def export_table(
    spark: SparkSession,
    warehouse_dir: str,
    table_name: str,
    output_dir: str,
    run_id: str | None = None,
) -> str:
    """Publish the table as the current export in ``output_dir`` and return the directory of CSV files."""
    warehouse = Warehouse(spark, warehouse_dir)
    with AuditLog(warehouse, "export_csv", run_id).step(f"export_{table_name}"):
        return export_csv(warehouse.table(table_name).read(), output_dir)


def import_table(
    spark: SparkSession,
    warehouse_dir: str,
    table_name: str,
    path: str,
    run_id: str | None = None,
) -> int:
    """Load a CSV file or directory into an empty clone of ``table_name`` and return the imported row count.

    Columns are matched by position. Any invalid value or malformed record fails the import and leaves
    the clone empty. The original table is never modified.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with AuditLog(warehouse, "import_csv", run_id).step(
        f"import_{table_name}"
    ) as metrics:
        target_table = clone_empty(
            warehouse, table_name, get_import_table_name(table_name)
        )
        column_types = {
            field.name: field.dataType.simpleString() for field in target_table.schema
        }
        target_table.append(
            conform_or_fail(
                read_by_position(spark, path, list(column_types)), column_types
            )
        )
        metrics["rows_read"] = metrics["rows_inserted"] = target_table.read().count()
    return metrics["rows_inserted"]


def export_to_database(
    warehouse: Warehouse,
    table_name: str,
    database: Database,
    database_table: str,
    run_id: str | None = None,
) -> int:
    """Replace a database table's rows with those of a warehouse table and return the row count."""
    with AuditLog(warehouse, "export_database", run_id).step(
        f"export_{table_name}"
    ) as metrics:
        metrics["rows_read"] = replace_rows(
            warehouse.table(table_name).read(), database, database_table
        )
    return metrics["rows_read"]


def import_from_database(
    warehouse: Warehouse,
    table_name: str,
    database: Database,
    database_table: str,
    partition_col: str,
    run_id: str | None = None,
) -> int:
    """Overwrite a warehouse table from a JDBC read range-partitioned on ``partition_col``; return the row count."""
    target_table = warehouse.table(table_name)
    with AuditLog(warehouse, "import_database", run_id).step(
        f"import_{table_name}"
    ) as metrics:
        target_table.replace(
            scan_table(warehouse.spark, database, database_table, partition_col)
        )
        metrics["rows_read"] = metrics["rows_inserted"] = target_table.read().count()
    return metrics["rows_inserted"]
