"""Tests for the nightly ledger load, using synthetic CSV feeds."""

from unittest.mock import patch

import pytest

from tallyhouse.operators.store import quarantine, get_quarantine_table
from tallyhouse.plans.loading.jobs import load_ledger_feeds
from tallyhouse.plans.loading.postings import (
    get_rejected_postings,
    filter_valid_postings,
)
from tallyhouse.plans.loading.queries import reload_postings
from tallyhouse.plans.loading.specs import (
    ACCOUNTS,
    BALANCES,
    CURRENCIES,
    DELIVERED_TABLES,
    POSTINGS,
)
from tallyhouse.sources.audit import AuditLog, read_audit_log
from tallyhouse.sources.csv_files import FeedLayoutError
from tallyhouse.sources.extracts import stream_extract
from tallyhouse.streaming.jobs import load_postings
from tests.feeds import BALANCE_HEADER, POSTING_HEADER, write_ledger_feeds
from tests.support import (
    SimulatedCrash,
    jan_timestamp,
    bag,
    jan,
    get_physical_plan,
    count_scanned_rows,
    stopped_before_publishing,
    to_tuples,
    write_extracts,
    write_file,
)

EXPECTED_TOTALS = [
    ("ft_posting_f", 5, 1, 2, 2, 2),
    ("ft_balance_f", 4, 1, 1, 2, 2),
    ("md_account_d", 2, 0, 0, 2, 2),
    ("md_currency_d", 1, 0, 0, 1, 1),
    ("md_exchange_rate_d", 1, 0, 0, 1, 1),
    ("md_ledger_account_s", 0, 0, 0, 0, 0),
]


@pytest.fixture
def feeds(tmp_path):
    return write_ledger_feeds(tmp_path / "feeds")


@pytest.fixture
def load(spark, feeds, warehouse):
    return lambda run_id=None: bag(
        load_ledger_feeds(spark, str(feeds), warehouse.folder, run_id)
    )


def test_load_stages_validates_merges_and_logs_feeds_and_rerun_is_noop(warehouse, load):
    assert load() == bag(EXPECTED_TOTALS)
    currencies_df = warehouse.table(CURRENCIES.name).read()
    assert to_tuples(currencies_df.select("currency_code", "code_iso_char")) == [
        ("036", "É\x98")
    ]
    rejected_df = (
        get_quarantine_table(warehouse, POSTINGS)
        .read()
        .select("reject_reason", "unreadable")
    )
    assert bag(rejected_df) == bag(
        [("missing:debet_account_rk", None), ("unreadable_value", "credit_amount=ten")]
    )
    event_counts_df = (
        read_audit_log(warehouse)
        .groupBy("task_id")
        .pivot("event", ["start", "end"])
        .count()
    )
    assert bag(event_counts_df.drop("task_id")) == bag([(1, 1)] * 10)

    assert load("idle") == bag(EXPECTED_TOTALS)
    assert read_audit_log(warehouse).filter("run_id = 'idle'").count() == 0


@pytest.mark.parametrize(
    "table",
    ["stage.ft_posting_f", POSTINGS.name, "quarantine.ft_balance_f", BALANCES.name],
)
def test_rerun_completes_interrupted_load(warehouse, load, table):
    with stopped_before_publishing(table):
        load()
    assert load() == bag(EXPECTED_TOTALS)
    assert [
        get_quarantine_table(warehouse, spec).read().count()
        for spec in (POSTINGS, BALANCES)
    ] == [2, 1]


def test_load_is_incremental_and_late_delivery_does_not_overwrite_newer_data(
    warehouse, feeds, load
):
    write_file(
        feeds / "ft_balance_f/load_date=2018-03-01/a.csv",
        BALANCE_HEADER + "31.12.2017;1;1;300\n",
    )
    load()
    late_csv = BALANCE_HEADER + "31.12.2017;1;1;200\n31.12.2017;3;1;7\n"
    write_file(feeds / "ft_balance_f/load_date=2018-02-01/a.csv", late_csv)
    write_file(
        feeds / "ft_posting_f/extract.csv",
        POSTING_HEADER + "01-02-2018;1;2;5;5;2018-02-01T10:00:00Z\n",
    )
    totals = load()
    assert {("ft_balance_f", 7, 1, 1, 5, 3), ("ft_posting_f", 1, 0, 0, 1, 1)} <= set(
        totals
    )
    balances_df = (
        warehouse.table(BALANCES.name).read().select("account_rk", "balance_out")
    )
    assert bag(balances_df) == bag([(1, 300), (2, 50), (3, 7)])


def test_duplicate_postings_can_be_kept_as_separate_payments(spark, warehouse, feeds):
    totals = load_ledger_feeds(spark, str(feeds), warehouse.folder, keep_repeats=True)
    assert ("ft_posting_f", 5, 0, 2, 3, 3) in to_tuples(totals)


def test_late_delivery_is_rejected_when_newer_delivery_files_are_missing(
    spark, warehouse, load, tmp_path
):
    load()
    next_feeds_dir = tmp_path / "next night"
    for spec in DELIVERED_TABLES:
        (next_feeds_dir / spec.table).mkdir(parents=True)
    write_file(next_feeds_dir / "ft_posting_f/extract.csv", POSTING_HEADER)
    write_file(
        next_feeds_dir / "ft_balance_f/load_date=2017-12-31/a.csv",
        BALANCE_HEADER + "31.12.2017;1;1;0\n",
    )
    with pytest.raises(FeedLayoutError, match="2018-01-01"):
        load_ledger_feeds(spark, str(next_feeds_dir), warehouse.folder)


def test_loads_unpartitioned_feeds_and_fails_on_missing_feed(
    spark, warehouse, feeds, tmp_path
):
    flat_dir = tmp_path / "flat"
    for i, path in enumerate(sorted(feeds.rglob("*.csv"))):
        table = path.relative_to(feeds).parts[0]
        write_file(
            flat_dir / (f"{table}.csv" if i % 2 else f"{table}/a.csv"),
            path.read_text("latin-1"),
            "latin-1",
        )
    with pytest.raises(FeedLayoutError, match="md_ledger_account_s"):
        load_ledger_feeds(spark, str(flat_dir), warehouse.folder)
    assert not warehouse.table(POSTINGS.name).exists()

    (flat_dir / "md_ledger_account_s").mkdir()
    assert bag(load_ledger_feeds(spark, str(flat_dir), warehouse.folder)) == bag(
        EXPECTED_TOTALS
    )
    (flat_dir / "md_ledger_account_s/2018-01-01").mkdir()
    with pytest.raises(FeedLayoutError, match="is not named like"):
        load_ledger_feeds(spark, str(flat_dir), warehouse.folder)


def test_payments_differing_only_in_undeclared_column_are_not_deduplicated(feeds, load):
    payment = "02-01-2018;2;1;10;20;2018-01-02T10:00:00Z"
    write_file(
        feeds / "ft_posting_f/extract.csv",
        f"DOC_NO;{POSTING_HEADER}1;{payment}\n2;{payment}\n",
    )
    write_file(
        feeds / "ft_posting_f/resent.csv",
        f"{POSTING_HEADER.strip()};DOC_NO\n{payment};2\n",
    )
    assert ("ft_posting_f", 3, 1, 0, 2, 2) in load()


def test_staged_posting_filters_scan_only_matching_rows_without_reparsing(
    warehouse, load
):
    load()
    staged_df = warehouse.table("stage.ft_posting_f").read()
    assert (
        count_scanned_rows(get_rejected_postings(staged_df))
        == count_scanned_rows(filter_valid_postings(staged_df))
        == 2
    )
    assert "RLIKE" not in get_physical_plan(filter_valid_postings(staged_df))


def test_counts_duplicate_postings_and_quarantines_invalid_ones_with_reason(
    warehouse, feeds, load
):
    # Synthetic records, deliberately corrupted.
    records = [
        ";;;;;",
        "30.02.2018;1;2;ten;5;",
        " 2018-01-02;1;2;5;5;",
        "2018-01-02;;2;5;5;",
        "02.01.2018;1;1;;;",
    ]
    write_file(
        feeds / "ft_posting_f/extract.csv",
        POSTING_HEADER + "\n".join(records * 2) + "\n",
    )
    assert ("ft_posting_f", 10, 5, 4, 1, 1) in load()
    assert to_tuples(warehouse.table(POSTINGS.name).read()) == [
        (jan(2), 1, 1, None, None, None, "02.01.2018")
    ]
    expected_reasons = [
        ("missing:oper_date", None),
        ("unreadable_value", "credit_amount=ten; oper_date=30.02.2018"),
        ("unreadable_value", "oper_date= 2018-01-02"),
        ("missing:credit_account_rk", None),
    ]
    assert bag(
        get_quarantine_table(warehouse, POSTINGS)
        .read()
        .select("reject_reason", "unreadable")
    ) == bag(expected_reasons)

    write_file(feeds / "ft_posting_f/extract.csv", POSTING_HEADER)
    assert ("ft_posting_f", 0, 0, 0, 0, 0) in load()


def test_restart_backfills_audit_end_events_for_completed_loads(warehouse, load):
    original_end = AuditLog.end

    def crash_before_logging(log, task, *args, **counts):
        if task.startswith("insert_ft_"):
            raise SimulatedCrash
        original_end(log, task, *args, **counts)

    with patch.object(AuditLog, "end", crash_before_logging), pytest.raises(
        SimulatedCrash
    ):
        load("stopped")
    assert load() == load() == bag(EXPECTED_TOTALS)
    end_events_df = read_audit_log(warehouse).filter(
        "event = 'end' AND startswith(task_id, 'insert_ft_')"
    )
    assert bag(end_events_df.select("run_id", "load_date", "rows_read")) == bag(
        [("stopped", None, 5), ("stopped", jan(1), 4)]
    )


def test_streamed_postings_persist_after_unchanged_reload_and_do_not_rewrite_other_partitions(
    spark, warehouse, load, tmp_path
):
    load()
    postings = warehouse.table(POSTINGS.name)
    other_partition_files = postings.read([jan(2)]).inputFiles()
    input_dir = write_extracts(
        tmp_path / "inbox",
        {POSTINGS.table: [("09-01-2018", 1, 2, 7, 7, jan_timestamp(9))]},
    )
    load_postings(
        stream_extract(spark, input_dir, POSTINGS.table), warehouse
    ).awaitTermination()
    assert ("ft_posting_f", 5, 1, 2, 2, 3) in load()
    assert postings.read([jan(2)]).inputFiles() == other_partition_files


def test_account_delivery_rewrites_only_affected_month_partitions(
    warehouse, feeds, load
):
    load()
    accounts = warehouse.table(ACCOUNTS.name)
    first_delivery = feeds / "md_account_d/load_date=2018-01-01/a.csv"
    original_files = set(accounts.read().inputFiles())
    write_file(
        feeds / "md_account_d/load_date=2018-02-01/a.csv",
        first_delivery.read_text().replace("2017-01-01", "2018-01-20"),
    )
    assert ("md_account_d", 4, 0, 0, 4, 4) in load()
    assert original_files < set(accounts.read().inputFiles())


def test_reload_scans_only_rejected_postings_when_quarantining(spark, tmp_path):
    valid_rows = [
        ("2018-01-02", 1, 2, None, -5, jan_timestamp(2)),
        ("02.01.2018", 1, 2, None, -5, jan_timestamp(2)),
    ]
    invalid_rows = [
        (text, 1, 2, 5, 5, jan_timestamp(2)) for text in (None, "", "30.02.2018")
    ] + [("2018-01-02", 1, None, 5, 5, jan_timestamp(2))]
    input_dir = write_extracts(
        tmp_path, {POSTINGS.table: (valid_rows + invalid_rows) * 2}
    )
    with patch(
        "tallyhouse.plans.loading.postings.quarantine", wraps=quarantine
    ) as quarantine_spy:
        assert bag(reload_postings(spark, input_dir)) == bag(
            [(jan(2), 1, 2, None, -5, jan_timestamp(2))] * 2
        )
    warehouse, _, rejected_df = quarantine_spy.call_args.args
    assert count_scanned_rows(rejected_df) == 3
    reasons_df = (
        get_quarantine_table(warehouse, POSTINGS).read().select("reject_reason")
    )
    assert bag(reasons_df) == bag(
        [("missing:oper_date",), ("unreadable_value",), ("missing:debet_account_rk",)]
    )
