"""Tests for deduplication: which row is kept for each key and which rows are reported as duplicates."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.operators.dedup import (
    drop_non_unique_keys,
    deduplicate_with_counts,
    deduplicate_by_key,
    get_duplicate_rows,
)
from tallyhouse.operators.quality import lookup
from tests.support import bag, make_df, jan, get_physical_plan, to_tuples

SMALL_NULLABLE_INTS = st.sampled_from([None, 0, 1, 2])


def test_deduplicate_keeps_latest_date_and_ranks_null_highest(spark):
    df = make_df(
        spark,
        "id int, day date",
        [(1, jan(1)), (1, jan(5)), (2, jan(5)), (2, None), (None, jan(1))],
    )
    assert bag(deduplicate_by_key(df, ["id"], "day")) == bag(
        [(1, jan(5)), (2, None), (None, jan(1))]
    )


@pytest.mark.parametrize(("collation", "survivor"), [(None, "ёж"), ("ru", "Яма")])
def test_deduplicate_orders_strings_by_code_point_or_collation(
    spark, collation, survivor
):
    df = make_df(spark, "id int, name string", [(1, "ёж"), (1, "Яма"), (1, "арка")])
    assert to_tuples(deduplicate_by_key(df, ["id"], "name", collation)) == [
        (1, survivor)
    ]


@given(
    st.lists(
        st.tuples(SMALL_NULLABLE_INTS, SMALL_NULLABLE_INTS, SMALL_NULLABLE_INTS),
        min_size=5,
        max_size=30,
    )
)
def test_keeps_one_input_row_per_key_deterministically_and_reports_duplicates(
    spark, values
):
    df = make_df(spark, "id int, a int, b int", values)
    deduplicated_df = deduplicate_by_key(df, ["id"])
    assert bag(deduplicated_df) <= bag(values)
    assert bag(deduplicated_df.select("id")) == bag({(row[0],) for row in values})
    assert bag(
        deduplicate_by_key(
            make_df(spark, "id int, a int, b int", values[::-1]).repartition(3), ["id"]
        )
    ) == bag(deduplicated_df)
    assert deduplicated_df.count() + get_duplicate_rows(
        df, ["id"]
    ).distinct().count() == len(values)


def test_drops_all_rows_with_non_unique_keys_but_keeps_null_keys(spark):
    df = make_df(
        spark, "id int, rate int", [(1, 5), (1, 5), (2, 6), (None, 7), (None, 7)]
    )
    assert bag(drop_non_unique_keys(df, ["id"])) == bag([(2, 6), (None, 7), (None, 7)])


def test_deduplicate_with_counts_is_idempotent(spark):
    deduplicated_df = deduplicate_with_counts(
        make_df(spark, "id int", [(None,), (None,), (1,)])
    )
    assert (
        bag(deduplicated_df)
        == bag(deduplicate_with_counts(deduplicated_df))
        == bag([(None, 2), (1, 1)])
    )


def test_lookup_supports_composite_keys_and_predicate_pushdown(spark, tmp_path):
    make_df(
        spark, "id int, day date", [(1, jan(1)), (1, jan(2)), (None, jan(1))]
    ).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    assert to_tuples(lookup(df, id=1, day=jan(2))) == [(1, jan(2))]
    assert to_tuples(lookup(df, id=None)) == to_tuples(lookup(df, id=9)) == []
    assert "EqualTo(id,1)" in get_physical_plan(lookup(df, id=1))
