"""Run each streaming job to completion on a folder of extracts and return its output table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.clients.jobs import CLIENT_MART
from tallyhouse.plans.loading.detail import RawDetail
from tallyhouse.plans.loading.specs import ACCOUNTS, POSTINGS
from tallyhouse.sources.extracts import stream_extract
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import jobs, specs

Job = Callable[[DataFrame, Warehouse], StreamingQuery]


def stream_posting_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting table after validating, deduplicating and appending all incoming postings."""
    return _run_streaming_job(
        spark, data_dir, POSTINGS.table, jobs.load_postings, POSTINGS.name
    ).select(*POSTINGS.columns)


def stream_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incrementally aggregated turnover per account and day, including late-arriving postings."""
    return _run_streaming_job(
        spark,
        data_dir,
        POSTINGS.table,
        jobs.keep_turnover_current,
        specs.LIVE_TURNOVER.name,
    )


def stream_ledger_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intraday posting leg counts and totals per hour, side, ledger account and currency."""
    job = partial(
        jobs.monitor_ledger_activity, detail=RawDetail.of_folder(spark, data_dir)
    )
    return _run_streaming_job(
        spark, data_dir, POSTINGS.table, job, specs.LEDGER_ACTIVITY.name
    ).drop("on_date")


def stream_upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently delivered valid record for each account version."""
    return _run_streaming_job(
        spark, data_dir, ACCOUNTS.table, jobs.merge_accounts, specs.LIVE_ACCOUNTS.name
    )


def stream_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per distinct balance break."""
    return _run_streaming_job(
        spark,
        data_dir,
        "rd_account_balance",
        jobs.alert_balance_breaks,
        specs.BREAK_ALERTS.name,
    )


def stream_dedup_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client mart, deduplicated to one row per client version."""
    return _run_streaming_job(
        spark, data_dir, "dm_client", jobs.admit_clients, CLIENT_MART
    )


def _run_streaming_job(
    spark: SparkSession, data_dir: str, extract_name: str, job: Job, output_table: str
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    job(stream_extract(spark, data_dir, extract_name), warehouse).awaitTermination()
    return warehouse.table(output_table).read()
