"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries or failure points."""

from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.store import get_quarantine_table
from tallyhouse.plans.clients.jobs import CLIENT_MART
from tallyhouse.plans.clients.sql import DEDUPLICATED_CLIENTS
from tallyhouse.plans.loading.detail import RawDetail
from tallyhouse.plans.loading.postings import get_rejected_postings
from tallyhouse.plans.loading.specs import POSTINGS
from tallyhouse.plans.loading.sql import CLEAN_POSTINGS
from tallyhouse.sources.extracts import read_extract, stream_extract
from tallyhouse.streaming import jobs, specs, sql
from tests.awkward import DELIVERY_DATES
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    bag,
    get_physical_plan,
    session_settings,
    stopped_before_publishing,
)


class LandingFolder:
    """A streaming source directory that receives an extract in batches, one Parquet file at a time."""

    def __init__(self, spark, source_dir, landing_dir, name):
        self.rows = pq.read_table(f"{source_dir}/{name}.parquet")
        self._folder = Path(landing_dir, f"{name}.parquet")
        self._folder.mkdir(parents=True)
        self.stream = stream_extract(spark, str(landing_dir), name)

    def shuffled_pieces(self, num_batches):
        shuffled_indices = Random(0).sample(range(len(self.rows)), len(self.rows))
        return [
            self.rows.take(shuffled_indices[offset::num_batches])
            for offset in range(num_batches)
        ]

    def deliver(self, batch):
        pq.write_table(
            batch, self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )


@pytest.fixture
def inbox(spark, awkward_dir, tmp_path):
    return lambda name: LandingFolder(spark, awkward_dir, tmp_path / "inbox", name)


@pytest.fixture
def play(monkeypatch):
    """Return a runner that feeds batches to a job one at a time, injecting crashes and restarting after each.

    The second batch crashes before publishing each of ``crash_tables``; the third crashes just before its commit.
    """
    original_consume = jobs.consume

    def consume_and_crash(stream, warehouse, name, handle, every):
        def handle_and_crash(batch):
            handle(batch)
            raise SimulatedCrash("stopped before the commit")

        return original_consume(stream, warehouse, name, handle_and_crash, every)

    def run_batches(landing, batches, start_query, *crash_tables):
        for batch_number, batch in enumerate(batches, start=1):
            landing.deliver(batch)
            for table_name in crash_tables if batch_number == 2 else ():
                with stopped_before_publishing(table_name):
                    start_query(landing.stream).awaitTermination()
            if batch_number == 3:
                with monkeypatch.context() as patcher, pytest.raises(
                    Exception, match="before the commit"
                ):
                    patcher.setattr(jobs, "consume", consume_and_crash)
                    start_query(landing.stream).awaitTermination()
            start_query(landing.stream).awaitTermination()

    return run_batches


def test_postings_are_stored_or_quarantined_exactly_once(
    spark, warehouse, awkward_dir, inbox, play
):
    landing = inbox("ft_posting_f")
    play(
        landing,
        landing.shuffled_pieces(3),
        lambda stream: jobs.load_postings(stream, warehouse),
        POSTINGS.name,
    )
    assert_matches_sql(
        warehouse.table(POSTINGS.name).read().select(*POSTINGS.columns),
        CLEAN_POSTINGS,
        awkward_dir,
    )
    rejected_df = get_rejected_postings(
        read_extract(spark, awkward_dir, POSTINGS.table)
    ).distinct()
    assert bag(get_quarantine_table(warehouse, POSTINGS).read()) == bag(rejected_df)


def test_turnover_counts_each_posting_exactly_once(warehouse, awkward_dir, inbox, play):
    landing = inbox("ft_posting_f")
    table_names = (specs.LIVE_TURNOVER.name, specs.COUNTED_POSTINGS.name)
    play(
        landing,
        landing.shuffled_pieces(3),
        lambda stream: jobs.keep_turnover_current(stream, warehouse),
        *table_names,
    )
    assert_matches_sql(
        warehouse.table(specs.LIVE_TURNOVER.name).read(), sql.LIVE_TURNOVER, awkward_dir
    )


def test_ledger_monitor_counts_each_batch_exactly_once(
    spark, warehouse, awkward_dir, inbox, play
):
    landing = inbox("ft_posting_f")
    table_name = specs.LEDGER_ACTIVITY.name
    detail = RawDetail.of_folder(spark, awkward_dir)
    play(
        landing,
        landing.shuffled_pieces(3),
        lambda stream: jobs.monitor_ledger_activity(stream, warehouse, detail=detail),
        table_name,
    )
    assert_matches_sql(
        warehouse.table(table_name).read().drop("on_date"),
        sql.HOURLY_LEDGER_ACTIVITY,
        awkward_dir,
    )


def test_ledger_monitor_avoids_sort_and_aggregates_only_after_rebalance(
    spark, warehouse, awkward_dir
):
    stream = stream_extract(spark, awkward_dir, POSTINGS.table)
    plans = []
    detail = RawDetail.of_folder(spark, awkward_dir)
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.object(
            jobs,
            "add_to_totals",
            lambda table, totals_df, *_: plans.append(get_physical_plan(totals_df)),
        ),
    ):
        jobs.monitor_ledger_activity(
            stream, warehouse, detail=detail
        ).awaitTermination()
    (plan,) = plans
    after_rebalance, _, before_rebalance = plan.rpartition(
        "REBALANCE_PARTITIONS_BY_COL"
    )
    assert (
        "Sort" not in plan
        and "partial_sum" in after_rebalance
        and "partial_sum" not in before_rebalance
    )


def test_merge_accounts_handles_out_of_order_and_duplicate_deliveries(
    warehouse, awkward_dir, inbox, play
):
    landing = inbox("md_account_d")
    table_name = specs.LIVE_ACCOUNTS.name
    batches = [
        landing.rows.filter(pc.field("load_date") == DELIVERY_DATES[index])
        for index in (2, 0, 3, 1, 0)
    ]
    play(
        landing,
        batches,
        lambda stream: jobs.merge_accounts(stream, warehouse),
        table_name,
    )
    assert_matches_sql(
        warehouse.table(table_name).read(), sql.LATEST_ACCOUNT_VERSIONS, awkward_dir
    )


def test_balance_breaks_alert_exactly_once_regardless_of_arrival_order(
    warehouse, awkward_dir, inbox, play
):
    landing = inbox("rd_account_balance")
    table_names = (specs.BREAK_ALERTS.name, specs.SEEN_BALANCES.name)
    play(
        landing,
        landing.shuffled_pieces(3),
        lambda stream: jobs.alert_balance_breaks(stream, warehouse),
        *table_names,
    )
    assert_matches_sql(
        warehouse.table(table_names[0]).read(), sql.BREAK_ALERTS, awkward_dir
    )


def test_existing_client_versions_are_never_overwritten(
    spark, warehouse, awkward_dir, inbox, play
):
    landing = inbox("dm_client")
    mart = warehouse.table(CLIENT_MART)
    first_batch, *later_batches = landing.shuffled_pieces(4)
    play(landing, [first_batch], lambda stream: jobs.admit_clients(stream, warehouse))
    initial_rows = bag(mart.read())
    play(
        landing,
        later_batches,
        lambda stream: jobs.admit_clients(stream, warehouse),
        CLIENT_MART,
    )
    assert (
        initial_rows
        < bag(mart.read())
        < bag(read_extract(spark, awkward_dir, "dm_client"))
    )
    keys_df = mart.read().select("client_rk", "effective_from_date")
    assert_matches_sql(
        keys_df,
        f"SELECT client_rk, effective_from_date FROM ({DEDUPLICATED_CLIENTS})",
        awkward_dir,
    )
