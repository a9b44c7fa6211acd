"""Test that shards are contiguous ranges of a global sort order, with boundaries within tolerance."""

from itertools import accumulate, groupby

import pytest

from tallyhouse.llm.sharding import shard_by_bytes
from tests.llm.corpus import documents, make_edge_case_docs, generate_text
from tests.support import bag, get_physical_plan, to_tuples

BASE_DOCS = [(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(1500)]
CORPORA = {
    "plain": BASE_DOCS,
    "a_third_are_copies": [
        (doc_id, text if doc_id % 3 else generate_text("hot", 30))
        for doc_id, text in BASE_DOCS
    ],
    "odd": make_edge_case_docs(),
    "fewer_rows_than_shards": BASE_DOCS[5:8],
    "one_row_repeated": [(1, "same")] * 50,
}


@pytest.mark.parametrize("name", CORPORA)
def test_shards_are_contiguous_sorted_and_balanced_within_tolerance(spark, name):
    sharded_df = shard_by_bytes(documents(spark, CORPORA[name]), 8, tolerance=0.01)
    sort_key = "xxhash64(coalesce(text, ''))", f"coalesce(doc_id, {-(2**63)}L)"
    rows = sorted(
        to_tuples(
            sharded_df.selectExpr("shard", "slot", *sort_key, "size", "doc_id", "text")
        ),
        key=lambda row: row[:2],
    )
    expected_rows = (
        (len((text or "").encode()) + 1, doc_id, text) for doc_id, text in CORPORA[name]
    )
    assert bag(row[4:] for row in rows) == bag(expected_rows)
    assert [row[2:4] for row in rows] == sorted(row[2:4] for row in rows)
    for _, shard_rows in groupby(rows, key=lambda row: row[0]):
        slots = [row[1] for row in shard_rows]
        assert slots == list(range(len(slots)))

    candidate_boundaries = [
        0,
        *accumulate(
            sum(row[4] for row in key_rows)
            for _, key_rows in groupby(rows, key=lambda row: row[2:4])
        ),
    ]
    target_bytes = candidate_boundaries[-1] / 8
    for shard in range(1, 9):
        error = abs(
            sum(row[4] for row in rows if row[0] < shard) - shard * target_bytes
        )
        assert error <= max(
            0.01 * target_bytes,
            min(
                abs(boundary - shard * target_bytes)
                for boundary in candidate_boundaries
            ),
        )


def test_small_duplicate_groups_stay_in_same_shard(spark):
    sharded_df = shard_by_bytes(
        documents(
            spark, [(doc_id, generate_text(doc_id // 3, 5)) for doc_id in range(1500)]
        ),
        4,
        0.02,
    )
    assert sharded_df.select("text", "shard").distinct().count() == 500


def test_custom_sort_key_uses_one_shuffle_and_more_partitions_than_shards(spark):
    docs_df = spark.range(900).selectExpr("id AS doc_id", "'text' AS text")
    sharded_df = shard_by_bytes(docs_df, 3, tolerance=0, key=("doc_id", "0"))
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    assert bag(sharded_df.select("doc_id", "shard", "slot")) == bag(
        (n, n // 300, n % 300) for n in range(900)
    )
    assert len(set(to_tuples(sharded_df.selectExpr("spark_partition_id()")))) > 3
