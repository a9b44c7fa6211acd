"""Command-line interface with one subcommand per job, for use with a scheduler or ``spark-submit``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.dedup import count_by_key
from tallyhouse.operators.quality import lookup
from tallyhouse.period import Period
from tallyhouse.plans.balances.breaks import Trust, list_breaks
from tallyhouse.plans.balances.jobs import (
    BALANCES_TABLE,
    repair_balances_and_mart,
    restore_balances,
)
from tallyhouse.plans.clients.jobs import clean_client_mart
from tallyhouse.plans.exchange.jobs import (
    export_table,
    export_to_database,
    import_from_database,
    import_table,
)
from tallyhouse.plans.ledger.jobs import (
    FORM_101,
    Opening,
    backfill_form_101,
    close_month,
    fill_turnover,
    roll_forward,
)
from tallyhouse.plans.loading.detail import StoredDetail
from tallyhouse.plans.loading.jobs import load_ledger_feeds
from tallyhouse.plans.loans.jobs import (
    compute_expected_mart_rows,
    rebuild_changed_periods,
    refill_loan_mart,
)
from tallyhouse.session import build_session
from tallyhouse.sources.audit import read_audit_log
from tallyhouse.sources.extracts import stream_extract
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming import jobs as streaming

MAX_DISPLAY_ROWS = 100

Command = Callable[[Warehouse, argparse.Namespace], object]

STREAMS = {
    "postings": ("ft_posting_f", streaming.load_postings),
    "turnover": ("ft_posting_f", streaming.keep_turnover_current),
    "activity": ("ft_posting_f", streaming.monitor_ledger_activity),
    "accounts": ("md_account_d", streaming.merge_accounts),
    "breaks": ("rd_account_balance", streaming.alert_balance_breaks),
    "clients": ("dm_client", streaming.admit_clients),
}
TRUSTED_SUMS = {"closing": Trust.CLOSING_SUM, "opening": Trust.OPENING_SUM}


def column_and_value(text: str) -> tuple[str, str]:
    column, value = text.split("=", 1)
    return column, value


def query_named(name: str) -> Callable[[SparkSession, str], DataFrame]:
    subject, _, function_name = name.partition(".")
    try:
        return getattr(
            import_module(f"tallyhouse.plans.{subject}.queries"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"there is no query {name}: {error}"
        ) from error


OPTIONS = {
    "feeds": {
        "required": True,
        "help": "folder with one CSV file, or one subfolder of them, per table",
    },
    "report-date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "a day in the month after the report's",
    },
    "first": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first day, as yyyy-mm-dd",
    },
    "last": {"type": date.fromisoformat, "help": "last day; by default the first"},
    "table": {"default": FORM_101, "help": "table as layer.name; by default Form 101"},
    "name": {"required": True, "help": "table as layer.name"},
    "path": {"required": True, "help": "file or folder to read"},
    "output": {"required": True, "help": "folder that receives the export"},
    "extracts": {"required": True, "help": "folder with the raw Parquet extracts"},
    "query": {
        "required": True,
        "type": query_named,
        "help": "as subject.function, such as ledger.dormant_accounts",
    },
    "job": {"required": True, "choices": STREAMS},
    "every": {
        "help": "how often to look for files, such as '1 minute'; by default take what is there and stop"
    },
    "keep-repeats": {
        "action": "store_true",
        "help": "take identical postings as separate payments",
    },
    "single-line": {
        "nargs": "+",
        "default": (),
        "help": "feeds with no line breaks in fields, so files can be split",
    },
    "opening": {
        "type": Opening,
        "help": "'reported' or 'carried' balances; by default carried if the mart has them",
    },
    "trust": {
        "choices": TRUSTED_SUMS,
        "default": "closing",
        "help": "which sum of a break is taken as correct",
    },
    "key": {
        "nargs": "+",
        "type": column_and_value,
        "help": "only the rows with these values, as column=value",
    },
    "columns": {
        "required": True,
        "nargs": "+",
        "help": "the columns that should be unique together",
    },
    "db-table": {
        "required": True,
        "help": "table in the database that spark.tallyhouse.jdbc.url names",
    },
    "split-by": {
        "required": True,
        "help": "integer or date column by whose ranges the table is read in parallel",
    },
    "run-id": {
        "help": "names the run in the audit log; repeat it to resume a stopped month-end close"
    },
}


def load_ledger(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load new ledger feeds into the detail layer."""
    options = args.run_id, args.keep_repeats, args.single_line
    return load_ledger_feeds(warehouse.spark, args.feeds, warehouse.folder, *options)


def close(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Write a month's turnover, balances and Form 101."""
    month = Period.month_before(args.report_date)
    return close_month(
        warehouse.spark,
        warehouse.folder,
        month,
        args.report_date,
        args.run_id,
        args.opening,
    )


def reload_turnover(warehouse: Warehouse, args: argparse.Namespace) -> Table:
    """Recompute some days of the turnover mart."""
    return fill_turnover(warehouse, StoredDetail(warehouse), _period_from_args(args))


def roll_balances(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Add days to the balance mart, each from the day before."""
    roll_forward(warehouse.spark, warehouse.folder, _period_from_args(args))


def backfill_form(warehouse: Warehouse, args: argparse.Namespace) -> Table:
    """Write Form 101 for all months that the days touch."""
    months = _period_from_args(args).months()
    return backfill_form_101(
        warehouse, StoredDetail(warehouse), Period(months[0].first, months[-1].last)
    )


def export_csv(warehouse: Warehouse, args: argparse.Namespace) -> str:
    """Export a table as CSV and print the folder of its files."""
    return export_table(
        warehouse.spark, warehouse.folder, args.table, args.output, args.run_id
    )


def import_csv(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Import CSV into a fresh copy of a table and print the number of rows."""
    return import_table(
        warehouse.spark, warehouse.folder, args.table, args.path, args.run_id
    )


def export_db(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Replace the rows of a database table with a stored table's, and print their number."""
    return export_to_database(
        warehouse,
        args.name,
        Database.of_session(warehouse.spark),
        args.db_table,
        args.run_id,
    )


def import_db(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Replace a stored table with a database table, and print its number of rows."""
    database = Database.of_session(warehouse.spark)
    return import_from_database(
        warehouse, args.name, database, args.db_table, args.split_by, args.run_id
    )


def clean_clients(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Remove duplicate versions from the client mart."""
    clean_client_mart(warehouse.spark, warehouse.folder, run_id=args.run_id)


def refill_loans(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge the loan refill files and rebuild the loan-holiday mart."""
    refill_loan_mart(warehouse.spark, args.feeds, warehouse.folder, args.run_id)


def refresh_loan_mart(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Rewrite the periods of the loan-holiday mart that are out of date."""
    return rebuild_changed_periods(warehouse, compute_expected_mart_rows(warehouse))


def repair_balances(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Back up and repair the daily balances, and rebuild their mart."""
    repair_order = sorted(Trust, key=lambda side: side is not TRUSTED_SUMS[args.trust])
    repair_balances_and_mart(
        warehouse.spark, warehouse.folder, args.run_id, repair_order
    )


def undo_repair(warehouse: Warehouse, args: argparse.Namespace) -> Table:
    """Restore the daily balances from their backup."""
    return restore_balances(warehouse)


def stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that land in an extract."""
    extract, job = STREAMS[args.job]
    stream_df = stream_extract(warehouse.spark, args.extracts, extract)
    job(stream_df, warehouse, args.every).awaitTermination()


def report(warehouse: Warehouse, args: argparse.Namespace) -> Table:
    """Run a query on a folder of extracts and store its result in the reports layer."""
    return _store_report(
        warehouse, args.query.__name__, args.query(warehouse.spark, args.extracts)
    )


def adopt(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Copy existing Parquet files into a table of the warehouse."""
    warehouse.table(args.name).replace(warehouse.spark.read.parquet(args.path))


def show(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Print some rows of a table, or look up a key in it."""
    df = warehouse.table(args.name).read()
    return lookup(df, **dict(args.key)) if args.key else df


def breaks(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """List the breaks of the stored daily balances in reports.balance_breaks, and print some."""
    breaks_df = list_breaks(
        warehouse.table(BALANCES_TABLE).read(), TRUSTED_SUMS[args.trust]
    )
    return _store_report(warehouse, "balance_breaks", breaks_df).read()


def duplicates(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """List the repeated keys of a stored table in reports.duplicates, and print some."""
    duplicates_df = count_by_key(
        warehouse.table(args.name).read(), args.columns
    ).filter("row_count > 1")
    return _store_report(warehouse, "duplicates", duplicates_df).read()


def log(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Print the latest rows of the audit log."""
    audit_df = read_audit_log(warehouse).selectExpr(
        "coalesce(operation_start_time, operation_end_time) AS time", "*"
    )
    return audit_df.drop("operation_start_time", "operation_end_time").orderBy(
        "time", ascending=False
    )


COMMANDS: dict[Command, tuple[str, ...]] = {
    load_ledger: ("feeds", "keep-repeats", "single-line", "run-id"),
    close: ("report-date", "opening", "run-id"),
    reload_turnover: ("first", "last"),
    roll_balances: ("first", "last"),
    backfill_form: ("first", "last"),
    export_csv: ("table", "output", "run-id"),
    import_csv: ("table", "path", "run-id"),
    export_db: ("name", "db-table", "run-id"),
    import_db: ("name", "db-table", "split-by", "run-id"),
    clean_clients: ("run-id",),
    refill_loans: ("feeds", "run-id"),
    refresh_loan_mart: (),
    repair_balances: ("trust", "run-id"),
    undo_repair: (),
    stream: ("job", "extracts", "every"),
    report: ("query", "extracts"),
    adopt: ("name", "path"),
    show: ("name", "key"),
    breaks: ("trust",),
    duplicates: ("name", "columns"),
    log: (),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result = args.command(Warehouse(spark or build_session(), args.warehouse), args)
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif isinstance(result, Table):
        print(f"wrote {result.name}")
    elif result is not None:
        print(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a job of the bank's data warehouse."
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds the warehouse's tables"
    )
    subcommands = parser.add_subparsers(required=True, metavar="job")
    for command, options in COMMANDS.items():
        subcommand = subcommands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subcommand.set_defaults(command=command)
        for option in options:
            subcommand.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def _store_report(warehouse: Warehouse, name: str, df: DataFrame) -> Table:
    table = warehouse.table(f"reports.{name}")
    table.replace(df)
    return table


def _period_from_args(args: argparse.Namespace) -> Period:
    return Period(args.first, args.last or args.first)
