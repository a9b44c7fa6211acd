"""Tests for upserts: the three column comparison modes, rejected rows, and merges into a stored table."""

import pytest

from tallyhouse.operators.merge import classify_changes, upsert
from tallyhouse.operators.quality import KeyViolationError, require_unique_keys
from tallyhouse.operators.store import get_quarantine_table
from tallyhouse.plans.loading import queries, sql
from tallyhouse.plans.loading.deliveries import (
    LoadCounts,
    conform_deliveries,
    merge_deliveries,
    merge_with_audit,
)
from tallyhouse.plans.loading.specs import ACCOUNTS, BALANCES, EXCHANGE_RATES
from tallyhouse.sources.audit import AuditLog, read_audit_log
from tallyhouse.sources.extracts import read_extract
from tallyhouse.spec import Field, TableSpec
from tests.awkward import DELIVERY_DATES
from tests.support import (
    assert_matches_sql,
    bag,
    make_df,
    jan,
    stopped_before_publishing,
    to_tuples,
)

# Currency key -> (stored values, incoming values, side expected after the upsert). Values are (end date, rate, code).
RATE_CASES = {
    1: ((jan(9), 1.5, "840"), None, "stored"),
    2: (None, (jan(9), 2.0, "978"), "incoming"),
    3: ((jan(9), 1.5, "840"), (jan(9), 1.6, "840"), "incoming"),
    4: ((jan(9), None, None), (jan(9), 0, ""), "stored"),
    5: ((None, 1.5, "840"), (jan(9), 1.5, "840"), "stored"),
    6: ((jan(9), 1.5, "840"), (None, 1.6, None), "incoming"),
    7: ((jan(9), 1.5, "840"), (jan(8), 1.5, "840"), "incoming"),
}


def rates(spark, values_by_currency):
    rows = [
        (jan(1), row[0], currency, *row[1:], jan(1))
        for currency, row in values_by_currency.items()
        if row
    ]
    return make_df(spark, "md_exchange_rate_d", rows).drop("load_date")


@pytest.fixture
def stored_and_incoming(spark):
    return [
        rates(spark, {currency: case[side] for currency, case in RATE_CASES.items()})
        for side in (0, 1)
    ]


def balances(spark, rows):
    return conform_deliveries(make_df(spark, "ft_balance_f", rows), BALANCES)


def test_upsert_replaces_entire_row_only_when_changed(spark, stored_and_incoming):
    expected = {
        currency: case[case[2] == "incoming"] for currency, case in RATE_CASES.items()
    }
    assert bag(upsert(*stored_and_incoming, EXCHANGE_RATES)) == bag(
        rates(spark, expected)
    )


def test_dry_run_reports_changed_columns(stored_and_incoming):
    changes_df = classify_changes(*stored_and_incoming, EXCHANGE_RATES).drop(
        "data_actual_date"
    )
    assert sorted(to_tuples(changes_df)) == [
        (2, "insert", None),
        (3, "update", "reduced_cource"),
        (4, "unchanged", None),
        (5, "unchanged", None),
        (6, "update", "reduced_cource,code_iso_num"),
        (7, "update", "data_actual_end_date"),
    ]


@pytest.mark.parametrize("ids", [[1, 1], [1, None]])
def test_null_or_duplicate_keys_fail_validation(spark, ids):
    with pytest.raises(KeyViolationError, match="feed"):
        require_unique_keys(
            {"stored": spark.range(3), "feed": make_df(spark, "id bigint", zip(ids))},
            ["id"],
        )


def test_key_fields_must_be_required():
    with pytest.raises(ValueError, match="required"):
        TableSpec("ds.loose", (Field("id", "int"),), key=("id",))


@pytest.mark.parametrize(
    ("spec", "expected"),
    [
        (BALANCES, sql.MERGED_BALANCES),
        (ACCOUNTS, sql.MERGED_ACCOUNTS),
        (EXCHANGE_RATES, sql.MERGED_RATES),
    ],
    ids=["balances", "accounts", "rates"],
)
def test_incremental_merges_with_last_delivery_replayed_match_single_batch(
    spark, warehouse, awkward_dir, spec, expected
):
    deliveries_df = conform_deliveries(
        read_extract(spark, awkward_dir, spec.table), spec
    )
    for load_dates in (
        DELIVERY_DATES[:1],
        DELIVERY_DATES[1:3],
        DELIVERY_DATES[3:],
        DELIVERY_DATES[3:],
    ):
        table = merge_deliveries(
            warehouse,
            spec,
            deliveries_df.filter(deliveries_df.load_date.isin(load_dates)),
        )
    assert_matches_sql(table.read(), expected, awkward_dir)


def test_rejected_rows_are_quarantined_once_with_reason(spark, warehouse):
    rows = [
        ("31.12.2017", 1, 1, 10, jan(1)),
        ("2017-12-31", 1, 1, 10, jan(1)),
        ("31.12.2017", 2, 1, 10, jan(1)),
        ("31.12.2017", 2, 1, 11, jan(1)),
        ("31.02.2018", 3, 1, 10, jan(1)),
        ("", 4, 1, 10, jan(1)),
    ]
    for _ in range(2):
        table = merge_deliveries(warehouse, BALANCES, balances(spark, rows))
    assert bag(table.read().select("account_rk")) == bag([(1,)])
    rejected_df = get_quarantine_table(warehouse, BALANCES).read()
    assert sorted(
        to_tuples(rejected_df.select("account_rk", "reject_reason", "unreadable"))
    ) == [
        (2, "conflicting_key", None),
        (2, "conflicting_key", None),
        (3, "unreadable_value", "on_date=31.02.2018"),
        (4, "missing:on_date", None),
    ]


def test_merge_is_atomic_and_rewrites_only_affected_partitions(spark, warehouse):
    initial_df = balances(
        spark, [("01.01.2018", 1, 1, 10, jan(1)), ("02.01.2018", 1, 1, 20, jan(1))]
    )
    correction_df = balances(spark, [("02.01.2018", 1, 1, 21, jan(2))])
    table = merge_deliveries(warehouse, BALANCES, initial_df)
    original_rows = bag(table.read())
    unchanged_files = table.read([jan(1)]).inputFiles()

    with stopped_before_publishing(BALANCES.name):
        merge_with_audit(warehouse, BALANCES, correction_df, AuditLog(warehouse, "job"))
    assert bag(table.read()) == original_rows
    assert bag(read_audit_log(warehouse).select("load_date", "event")) == bag(
        [(jan(2), "start")]
    )

    merge_with_audit(warehouse, BALANCES, correction_df, AuditLog(warehouse, "job"))
    assert bag(table.read()) == bag([(jan(1), 1, 1, 10), (jan(2), 1, 1, 21)])
    assert table.read([jan(1)]).inputFiles() == unchanged_files
    counts_df = (
        read_audit_log(warehouse).filter("event = 'end'").select(*LoadCounts._fields)
    )
    assert to_tuples(counts_df) == [LoadCounts(rows_read=1, rows_updated=1)]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_audit_log_row_counts_reconcile_for_every_delivery(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    audit_df = queries.load_audit(spark, data_dir)
    counts_df = audit_df.filter("event = 'end'").select(
        "load_date", *LoadCounts._fields
    )
    assert_matches_sql(counts_df, sql.BALANCE_LOAD_COUNTS, data_dir)

    rows = audit_df.orderBy("load_date", "event").collect()
    assert len({(row.run_id, row.dag_id, row.task_id) for row in rows}) <= 1
    for end, start in zip(rows[::2], rows[1::2], strict=True):
        assert start.operation_start_time <= end.operation_end_time
        assert (
            start.operation_end_time
            is start.rows_read
            is end.operation_start_time
            is None
        )
