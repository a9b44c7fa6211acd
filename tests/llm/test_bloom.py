"""Test that the Bloom filter has no false negatives, and few false positives when adequately sized."""

import pytest

from tallyhouse.llm.bloom import split_by_bloom_filter


@pytest.mark.parametrize(
    ("keys", "most_words", "most_others"),
    [(0, 1000, 0), (3000, 1000, 100), (3000, 200, 5000), (3000, 10, 17_000)],
    ids=["empty", "roomy", "crowded", "saturated"],
)
def test_has_no_false_negatives(spark, keys, most_words, most_others):
    split_dfs = split_by_bloom_filter(
        spark.range(20_000),
        "string(id)",
        spark.range(keys).selectExpr("string(id)"),
        most_words,
    )
    matched_ids, unmatched_ids = ([row.id for row in df.collect()] for df in split_dfs)
    assert sorted(matched_ids + unmatched_ids) == list(range(20_000))
    assert (
        set(matched_ids) >= set(range(keys)) and len(matched_ids) <= keys + most_others
    )
