"""Tests that each query with an exact result matches its reference SQL on sample, edge-case and empty extracts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.plans.balances import queries as balances
from tallyhouse.plans.balances import sql as balances_sql
from tallyhouse.plans.clients import queries as clients
from tallyhouse.plans.clients import sql as clients_sql
from tallyhouse.plans.exchange import queries as exchange
from tallyhouse.plans.exchange import sql as exchange_sql
from tallyhouse.plans.ledger import queries as ledger
from tallyhouse.plans.ledger import sql as ledger_sql
from tallyhouse.plans.loading import queries as loading
from tallyhouse.plans.loading import sql as loading_sql
from tallyhouse.plans.loans import queries as loans
from tallyhouse.plans.loans import sql as loans_sql
from tallyhouse.plans.postings import queries as postings
from tallyhouse.plans.postings import sql as postings_sql
from tallyhouse.plans.quality import queries as quality
from tallyhouse.plans.quality import sql as quality_sql
from tallyhouse.streaming import queries as streaming
from tallyhouse.streaming import sql as streaming_sql
from tests.support import assert_matches_sql, run_sql

MAX_CONCURRENT_COMPARISONS = 6

REFERENCE_SQL = {
    loading.conform_schema: loading_sql.CONFORMED_BALANCES,
    loading.reload_postings: loading_sql.CLEAN_POSTINGS,
    loading.upsert_balances: loading_sql.MERGED_BALANCES,
    loading.upsert_latest_balances: loading_sql.MERGED_BALANCES,
    loading.upsert_accounts: loading_sql.MERGED_ACCOUNTS,
    loading.upsert_currencies: loading_sql.MERGED_CURRENCIES,
    loading.upsert_exchange_rates: loading_sql.MERGED_RATES,
    loading.upsert_ledger_accounts: loading_sql.MERGED_CHART,
    loading.quarantined_accounts: loading_sql.QUARANTINED_ACCOUNTS,
    loading.delivery_corrections: loading_sql.DELIVERY_CORRECTIONS,
    quality.normalize_dates: quality_sql.DATE_FORMATS,
    quality.key_lookup: quality_sql.SPOT_CHECKED_BALANCES,
    quality.column_contract: quality_sql.CONTRACT_VIOLATIONS,
    quality.primary_key_check: quality_sql.PRIMARY_KEY_CHECK,
    quality.key_multiplicity: quality_sql.KEY_MULTIPLICITY,
    quality.purge_duplicated_keys: quality_sql.UNAMBIGUOUS_RATES,
    quality.version_timeline_faults: quality_sql.TIMELINE_VIOLATIONS,
    quality.orphan_references: quality_sql.ORPHAN_IDS,
    quality.feed_column_profile: quality_sql.COLUMN_PROFILE,
    ledger.daily_turnover: ledger_sql.DAILY_TURNOVER,
    ledger.daily_balance: ledger_sql.DAILY_BALANCE,
    ledger.form_101: ledger_sql.FORM_101,
    ledger.form_101_backfill: ledger_sql.FORM_101_BACKFILL,
    ledger.month_end_close: ledger_sql.CONTROL_TOTALS,
    ledger.period_reload: ledger_sql.RELOADED_TURNOVER,
    ledger.balance_roll_forward: ledger_sql.ROLLED_BALANCES,
    ledger.trial_balance_rollup: ledger_sql.TRIAL_BALANCE_ROLLUP,
    ledger.ledger_correspondence: ledger_sql.LEDGER_CORRESPONDENCE,
    ledger.currency_position: ledger_sql.CURRENCY_POSITION,
    ledger.currency_revaluation: ledger_sql.CURRENCY_REVALUATION,
    ledger.average_daily_balance: ledger_sql.AVERAGE_DAILY_BALANCE,
    ledger.top_accounts_by_ledger: ledger_sql.TOP_ACCOUNTS_BY_LEDGER,
    ledger.dormant_accounts: ledger_sql.DORMANT_ACCOUNTS,
    ledger.reported_balance_reconciliation: ledger_sql.REPORTED_BALANCE_DIFFERENCES,
    ledger.unbalanced_postings: ledger_sql.UNBALANCED_POSTINGS,
    ledger.missing_rate_days: ledger_sql.MISSING_RATE_DAYS,
    ledger.turnover_outside_validity: ledger_sql.TURNOVER_OUTSIDE_VALIDITY,
    ledger.account_classification_conflicts: ledger_sql.CLASSIFICATION_CONFLICTS,
    ledger.form_101_unexplained_changes: ledger_sql.UNEXPLAINED_FORM_CHANGES,
    ledger.form_101_restatement: ledger_sql.FORM_RESTATEMENT,
    postings.account_statement: postings_sql.ACCOUNT_STATEMENT,
    postings.late_posting_impact: postings_sql.LATE_POSTING_IMPACT,
    postings.linked_account_groups: postings_sql.LINKED_ACCOUNT_GROUPS,
    postings.funds_trace: postings_sql.FUNDS_TRACE,
    exchange.csv_export: exchange_sql.BALANCES_AS_TEXT,
    exchange.csv_round_trip: exchange_sql.CLIENTS_WITHOUT_EMPTY_TEXT,
    exchange.form_101_export: exchange_sql.FORM_101_AS_TEXT,
    exchange.jdbc_table_io: exchange_sql.DISTINCT_BALANCE_ROWS,
    clients.surplus_rows: clients_sql.DUPLICATE_ROWS,
    clients.drop_exact_duplicates: clients_sql.DISTINCT_CLIENT_ROWS,
    clients.dedup_clients: clients_sql.DEDUPLICATED_CLIENTS,
    clients.rebuild_client_history: clients_sql.SEGMENT_HISTORY,
    clients.client_identity_groups: clients_sql.IDENTITY_GROUPS,
    loans.distinct_values: loans_sql.FEED_DEAL_KEYS,
    loans.distinct_key_tuples: loans_sql.FEED_PRODUCT_VERSIONS,
    loans.key_set_filter: loans_sql.STORED_DEALS_IN_FEED,
    loans.row_counts: loans_sql.LAYER_ROW_COUNTS,
    loans.missing_versions: loans_sql.MISSING_VERSIONS,
    loans.dedup_deals: loans_sql.DEDUPLICATED_DEALS,
    loans.dedup_products: loans_sql.DEDUPLICATED_PRODUCTS,
    loans.changed_rows: loans_sql.DEAL_CHANGES,
    loans.upsert_deals: loans_sql.MERGED_DEALS,
    loans.upsert_products: loans_sql.MERGED_PRODUCTS,
    loans.upsert_currency_dict: loans_sql.MERGED_CURRENCY_NAMES,
    loans.full_refresh: loans_sql.RELOADED_DEALS,
    loans.version_aligned_join: loans_sql.STORED_DEALS_WITH_PRODUCT,
    loans.loan_holiday_preview: loans_sql.LOAN_HOLIDAY_PREVIEW,
    loans.loan_holiday_mart: loans_sql.LOAN_HOLIDAY_MART,
    loans.loan_mart_partial_rebuild: loans_sql.MART_CHANGES_BY_PERIOD,
    loans.deal_product_as_of: loans_sql.DEAL_PRODUCT_AS_OF,
    loans.loans_on_holiday_daily: loans_sql.DAILY_LOANS_ON_HOLIDAY,
    loans.holiday_rule_violations: loans_sql.HOLIDAY_RULE_VIOLATIONS,
    loans.client_loan_exposure: loans_sql.CLIENT_LOAN_EXPOSURE,
    balances.adjacent_day_pairs: balances_sql.ADJACENT_DAY_PAIRS,
    balances.breaks_trust_closing: balances_sql.BREAKS_TRUSTING_CLOSING,
    balances.breaks_trust_opening: balances_sql.BREAKS_TRUSTING_OPENING,
    balances.balance_break_summary: balances_sql.BREAK_SUMMARY,
    balances.repair_opening: balances_sql.REPAIRED_OPENINGS,
    balances.repair_closing: balances_sql.REPAIRED_CLOSINGS,
    balances.repair_cascading: balances_sql.CASCADED_REPAIR,
    balances.snapshot_copy: balances_sql.ORIGINAL_BALANCES,
    balances.balance_calendar_fill: balances_sql.FILLED_CALENDAR,
    balances.left_join_detail: balances_sql.ACCOUNTS_WITH_BALANCES,
    balances.lookup_with_default: balances_sql.ACCOUNTS_WITH_CURRENCY_NAME,
    balances.balance_turnover_preview: balances_sql.BALANCE_MART,
    balances.balance_turnover_mart: balances_sql.BALANCE_MART,
    balances.balance_mart_completeness: balances_sql.MART_COMPLETENESS,
    balances.balance_repair_and_mart: balances_sql.REPAIRED_BALANCE_MART,
    streaming.stream_posting_load: loading_sql.CLEAN_POSTINGS,
    streaming.stream_daily_turnover: streaming_sql.LIVE_TURNOVER,
    streaming.stream_ledger_activity: streaming_sql.HOURLY_LEDGER_ACTIVITY,
    streaming.stream_upsert_accounts: streaming_sql.LATEST_ACCOUNT_VERSIONS,
    streaming.stream_balance_breaks: streaming_sql.BREAK_ALERTS,
    streaming.stream_dedup_clients: clients_sql.DEDUPLICATED_CLIENTS,
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, since each mostly waits on query planning."""
    data_dir = request.getfixturevalue(request.param)
    tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)

    def compare(query):
        assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)

    pool = ThreadPoolExecutor(MAX_CONCURRENT_COMPARISONS)
    yield {query: pool.submit(compare, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_reference_sql_returns_rows_for_edge_case_extracts(awkward_dir, query):
    assert run_sql(REFERENCE_SQL[query], awkward_dir).num_rows > 0
