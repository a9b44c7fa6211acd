"""Tests for the CSV export and import jobs and JDBC table I/O."""

from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest

from tallyhouse.plans.exchange import queries
from tallyhouse.plans.exchange.jobs import (
    get_import_table_name,
    export_table,
    import_table,
)
from tallyhouse.sources import jdbc
from tallyhouse.sources.audit import read_audit_log
from tallyhouse.sources.csv_files import export_csv
from tests.support import bag, make_df, jan, write_file

REPORT_TABLE = "dm.report"
SCHEMA = "day date, name string, amount decimal(28,2)"
IN_MEMORY_DB = jdbc.Database(
    "jdbc:derby:memory:exchange_test;create=true", connections=3
)


@pytest.fixture
def report(spark, warehouse):
    table = warehouse.table(REPORT_TABLE)
    table.replace(make_df(spark, SCHEMA, [(jan(31), 'Счёт "А", да', -10_000_000)]))
    return table


def read_exported_text(export_dir):
    return "".join(path.read_text() for path in Path(export_dir).glob("*.csv"))


def test_export_writes_plain_csv_and_rerun_overwrites_it(
    spark, warehouse, report, tmp_path
):
    output_dir = str(tmp_path / "outbox")
    export_dir = export_table(spark, warehouse.folder, REPORT_TABLE, output_dir)
    assert (
        read_exported_text(export_dir)
        == 'day,name,amount\n2018-01-31,"Счёт ""А"", да",-10000000.00\n'
    )

    with pytest.raises(Exception, match="halfway"):
        export_csv(
            report.read().selectExpr("string(raise_error('halfway'))"), output_dir
        )
    assert "Счёт" in read_exported_text(export_dir)

    report.replace(make_df(spark, SCHEMA, [(None, "", 0)]))
    assert export_table(spark, warehouse.folder, REPORT_TABLE, output_dir) == export_dir
    assert read_exported_text(export_dir) == "day,name,amount\n,,0.00\n"
    assert (
        spark.read.csv(output_dir, header=True, recursiveFileLookup=True).count() == 1
    )
    assert bag(read_audit_log(warehouse).select("event")) == bag(
        [("start",), ("end",)] * 2
    )


def test_import_resolves_columns_by_position_and_is_idempotent(
    spark, warehouse, report, tmp_path
):
    original = bag(report.read())
    path = write_file(tmp_path / "edited.csv", "amount,whatever\n2018-01-01,,1.50\n")
    assert [
        import_table(spark, warehouse.folder, REPORT_TABLE, path) for _ in range(2)
    ] == [1, 1]
    assert bag(warehouse.table(get_import_table_name(REPORT_TABLE)).read()) == bag(
        [(jan(1), None, Decimal("1.50"))]
    )
    assert bag(report.read()) == original


@pytest.mark.parametrize(
    "record",
    ["2018-01-01,a,much", '2018-01-01,a,"1,5"', "2018-01-01,a", "2018-01-01,a,1,2"],
)
def test_import_fails_on_malformed_record_and_loads_no_rows(
    spark, warehouse, report, tmp_path, record
):
    path = write_file(
        tmp_path / "edited.csv", f"day,name,amount\n2018-01-01,fine,1\n{record}\n"
    )
    with pytest.raises(Exception, match="is not a valid|FAILED_READ_FILE"):
        import_table(spark, warehouse.folder, REPORT_TABLE, path)
    assert warehouse.table(get_import_table_name(REPORT_TABLE)).read().count() == 0
    assert bag(read_audit_log(warehouse).select("event")) == bag([("start",)])


def test_empty_clone_of_client_mart_has_same_columns_and_no_rows(spark, sample_dir):
    profile_df = queries.empty_clone(spark, sample_dir).selectExpr(
        "table_name", "column_name", "row_count > 0"
    )
    columns = spark.read.parquet(f"{sample_dir}/dm_client.parquet").columns
    has_rows = {"dm.client": True, "dm.client_v2": False}
    assert bag(profile_df) == bag(
        (table, column, has_rows[table]) for table in has_rows for column in columns
    )


def test_jdbc_overwrite_and_partitioned_read_preserve_rows(spark):
    values = [
        ("", 2**63 - 1, "9999999999999999.99"),
        (None, None, None),
        ("ё ", -5, "0.10"),
        ("ё ", -5, "0.10"),
    ]
    df = make_df(spark, "text string, id bigint, amount decimal(18,2)", values)
    assert [jdbc.replace_rows(df, IN_MEMORY_DB, "twice") for _ in range(2)] == [4, 4]
    assert spark.read.jdbc(IN_MEMORY_DB.url, "twice").columns == df.columns
    scanned_df = jdbc.scan_table(spark, IN_MEMORY_DB, "twice", split_by="ID")
    assert bag(scanned_df) == bag(df) and scanned_df.rdd.getNumPartitions() == 3
    jdbc.replace_rows(df.limit(0), IN_MEMORY_DB, "twice")
    assert jdbc.scan_table(spark, IN_MEMORY_DB, "twice", split_by="id").count() == 0


def test_jdbc_write_is_retried_when_rows_are_duplicated(spark):
    with patch.object(jdbc, "_count", side_effect=[6, 3]) as mock_count:
        assert jdbc.replace_rows(spark.range(3), IN_MEMORY_DB, "retried") == 3
    assert mock_count.call_count == 2
    with patch.object(jdbc, "_count", return_value=6), pytest.raises(
        RuntimeError, match="holds 6 rows"
    ):
        jdbc.replace_rows(spark.range(3), IN_MEMORY_DB, "retried")


def test_jdbc_url_is_required_on_a_cluster(spark, sample_dir):
    with patch.object(spark.sparkContext, "master", "yarn"), pytest.raises(
        RuntimeError, match="jdbc.url"
    ):
        queries.jdbc_table_io(spark, sample_dir)
