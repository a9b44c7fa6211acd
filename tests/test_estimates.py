"""Tests that compare sketch estimates and the audit sample against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tallyhouse.plans.loading.sql import CLEAN_POSTINGS
from tallyhouse.plans.postings import queries, sql
from tallyhouse.plans.postings.monitoring import sample_for_audit
from tallyhouse.plans.quality.queries import approx_key_cardinality
from tallyhouse.plans.quality.sql import EXACT_KEY_CARDINALITY
from tallyhouse.sources.extracts import read_extract
from tests.support import bag, run_sql, to_tuples


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def zip_sorted_rows(estimates, exact):
    return zip(sorted(to_tuples(estimates)), sorted(to_tuples(exact)), strict=True)


def test_approx_active_accounts_are_within_five_percent(spark, data_dir):
    exact = run_sql(sql.EXACT_ACTIVE_ACCOUNTS, data_dir)
    for (day, *estimated), (exact_day, *counts) in zip_sorted_rows(
        queries.approx_active_accounts(spark, data_dir), exact
    ):
        assert day == exact_day and estimated == pytest.approx(counts, rel=0.05, abs=2)


def test_approx_key_cardinality_is_within_three_percent_and_capped_at_row_count(
    spark, data_dir
):
    exact = run_sql(EXACT_KEY_CARDINALITY, data_dir)
    for (table, row_count, estimate), (*expected, key_count) in zip_sorted_rows(
        approx_key_cardinality(spark, data_dir), exact
    ):
        assert [
            table,
            row_count,
        ] == expected and row_count >= estimate == pytest.approx(
            key_count, rel=0.03, abs=2
        )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    exact = run_sql(sql.SORTED_DAILY_AMOUNTS, data_dir)
    estimates_df = queries.approx_amount_quantiles(spark, data_dir)
    for (day, row_count, *values), (exact_day, amounts) in zip_sorted_rows(
        estimates_df, exact
    ):
        assert (day, row_count) == (exact_day, len(amounts)) and values == sorted(
            values
        )
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.005 * row_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row_count <= max_rank + tolerance
            )


def test_approx_hot_accounts_finds_all_heavy_hitters_and_excludes_infrequent_accounts(
    spark, data_dir
):
    estimates = {
        (side, account): row_count
        for side, account, row_count in to_tuples(
            queries.approx_hot_accounts(spark, data_dir)
        )
    }
    for side, account, row_count, side_total in to_tuples(
        run_sql(sql.EXACT_ROWS_PER_ACCOUNT, data_dir)
    ):
        if (side, account) in estimates:
            assert row_count >= 0.005 * int(side_total)
            assert abs(estimates.pop((side, account)) - row_count) <= math.ceil(
                0.002 * int(side_total)
            )
        else:
            assert row_count < 0.01 * int(side_total)
    assert not estimates


def test_audit_sample_includes_all_large_postings_and_samples_each_day_proportionally(
    spark, data_dir
):
    postings = to_tuples(run_sql(CLEAN_POSTINGS, data_dir))
    large_postings = bag(
        row for row in postings if abs(row[3] or 0) >= queries.VERY_LARGE_AMOUNT
    )
    other_postings = bag(postings) - large_postings
    sample = to_tuples(queries.posting_audit_sample(spark, data_dir))
    sampled_others = bag(row[:6] for row in sample if row[6:] == ("other", 100))
    assert bag(row[:6] for row in sample if row[6:] == ("large", 1)) == large_postings
    assert (
        sampled_others <= other_postings
        and len(sample) == large_postings.total() + sampled_others.total()
    )

    population, sampled = (
        Counter(row[0] for row in rows.elements())
        for rows in (other_postings, sampled_others)
    )
    for population_size, sample_size in [
        (population.total(), sampled.total()),
        *((population[day], sampled[day]) for day in population),
    ]:
        assert (
            abs(sample_size - population_size / 100)
            <= 0.5 * math.sqrt(population_size) + 3
        )


def test_audit_sample_depends_on_seed_but_not_row_order(spark, sample_dir):
    raw_df = read_extract(spark, sample_dir, "ft_posting_f")
    baseline, shuffled, reseeded = (
        bag(sample_for_audit(df, queries.VERY_LARGE_AMOUNT, 100, seed))
        for df, seed in (
            (raw_df, 1),
            (raw_df.union(raw_df).repartition(5), 1),
            (raw_df, 2),
        )
    )
    assert baseline == shuffled != reseeded
