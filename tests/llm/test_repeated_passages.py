"""Test passage deduplication against a brute-force reference, and the count-min sketch against exact counts."""

import re
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.count_min import CountMinSketch
from tallyhouse.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import documents, make_edge_case_docs, generate_text, words_of
from tests.support import bag, get_physical_plan


def corpus():
    rng = Random(0)
    passages = [
        generate_text(("shared", length), length) for length in (19, 20, 21, 60)
    ]
    doc_segments = (
        [
            generate_text(n, n % 30),
            rng.choice(passages),
            generate_text(-n, n % 7),
            rng.choice(passages),
        ]
        for n in range(90)
    )
    texts = [
        rng.choice([" ", "\n", " \t "]).join(segments) for segments in doc_segments
    ] + [generate_text("hot", 45)] * 45
    return [*zip(rng.sample(range(1000), len(texts)), texts), *make_edge_case_docs()]


def reference_remove_passages(docs, window_size):
    def extract_windows(doc_id, text):
        words = words_of(text)
        sort_key = (doc_id is None, doc_id or 0)
        return [
            (tuple(words[i : i + window_size]), (*sort_key, i))
            for i in range(len(words) - window_size + 1)
        ]

    first_positions = {}
    for passage, position in (
        occurrence for doc in docs for occurrence in extract_windows(*doc)
    ):
        first_positions[passage] = min(position, first_positions.get(passage, position))
    for doc_id, text in docs:
        removed_indices = {
            position[2] + offset
            for passage, position in extract_windows(doc_id, text)
            if first_positions[passage] < position
            for offset in range(window_size)
        }
        prefix, *words = re.split(
            r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", text or ""
        )
        yield doc_id, len(words), len(removed_indices), prefix + "".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )


@pytest.mark.parametrize(
    ("window", "sizes"),
    [
        (20, {}),
        (20, {"block_bytes": 9000}),
        (20, {"cells_per_byte": 0.001}),
        (3, {"block_bytes": 40_000}),
    ],
    ids=["default", "many_blocks", "saturated_sketch", "short_windows"],
)
def test_removes_duplicate_passages_after_first_occurrence(spark, window, sizes):
    docs = corpus()
    assert bag(
        remove_repeated_passages(documents(spark, docs), window, **sizes)
    ) == bag(reference_remove_passages(docs, window))


def test_removes_nothing_when_all_documents_are_shorter_than_window(spark):
    result_df = remove_repeated_passages(
        documents(spark, [(1, "a b"), (2, "a b"), (3, None)])
    )
    assert bag(result_df) == bag([(1, 2, 0, "a b"), (2, 2, 0, "a b"), (3, 0, 0, "")])


def test_shuffles_texts_once_without_broadcast(spark, sample_dir):
    result_df = remove_repeated_passages(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    result_df.collect()
    plan = get_physical_plan(result_df).split("Initial Plan")[0]
    assert (
        plan.count("FileScan"),
        plan.count("ReusedExchange"),
        plan.count("Broadcast"),
    ) == (1, 2, 0)


@pytest.mark.parametrize("width", [400_000, 10**9], ids=["small_gaps", "large_gaps"])
def test_merged_sketches_flag_all_duplicates_with_few_false_positives(width):
    partitions = (
        np.random.default_rng(0).integers(0, 150_000, (6, 5000)).astype(np.uint64)
    )
    sketch = CountMinSketch(2, width, width // 3)
    counters_by_shard = defaultdict(dict)
    flags_by_partition = defaultdict(list)
    for partition_id, hashes in enumerate(partitions):
        for shard, counters in zip(*sketch.sketch(hashes)):
            counters_by_shard[shard][partition_id] = counters
    for _, counters_by_partition in sorted(counters_by_shard.items()):
        duplicate_flags, offsets = sketch.merge(
            pa.array(counters_by_partition.values())
        )
        for partition_id, flags in zip(
            counters_by_partition, np.split(duplicate_flags, offsets[1:-1])
        ):
            flags_by_partition[partition_id].append(flags)
    is_flagged = np.array(
        [
            sketch.may_repeat(hashes, np.concatenate(flags_by_partition[i]))
            for i, hashes in enumerate(partitions)
        ]
    )
    is_duplicate = np.bincount(partitions.ravel().astype(int))[partitions] > 1
    assert is_flagged[is_duplicate].all() and is_flagged[~is_duplicate].mean() < 0.01
