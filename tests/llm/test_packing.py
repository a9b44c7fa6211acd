"""Test that sequence packing is lossless and that the packing plan matches the brute-force optimum."""

from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.cutting_stock import plan_patterns, solve_relaxation
from tallyhouse.llm.packing import (
    assemble_sequences,
    chunk_documents,
    split_chunks_to_fit,
    pack_chunks,
)
from tests.llm.corpus import documents, make_edge_case_docs, generate_text
from tests.support import bag, make_df, to_tuples


def test_padded_sequences_contain_each_chunk_exactly_once(spark, byte_bpe, library_ids):
    docs = [
        *((doc_id, generate_text(doc_id, doc_id * 3)) for doc_id in range(120)),
        *make_edge_case_docs(),
    ]
    packed_df = pack_chunks(
        chunk_documents(documents(spark, docs), byte_bpe, end_id=1, capacity=256),
        capacity=256,
    )
    sequences = to_tuples(assemble_sequences(packed_df, pad_id=7, capacity=256))
    chunks = []
    for _, content, doc_ids, lengths in sequences:
        *sequence_chunks, padding = np.split(
            np.frombuffer(content, "<u4"), np.cumsum(lengths)
        )
        assert padding.tolist() == [7] * (256 - sum(lengths))
        chunks += [
            (doc_id, *ids.tolist()) for doc_id, ids in zip(doc_ids, sequence_chunks)
        ]
    encoded_docs = [(doc_id, [*library_ids(text), 1]) for doc_id, text in docs]
    assert bag(chunks) == bag(
        (doc_id, *ids[i : i + 256])
        for doc_id, ids in encoded_docs
        for i in range(0, len(ids), 256)
    )
    assert sorted(sequence[0] for sequence in sequences) == list(range(len(sequences)))
    assert len(sequences) <= sum(len(ids) for _, ids in encoded_docs) / 256 + 3


@pytest.mark.parametrize(
    ("capacity", "length_classes", "length"),
    [
        (2048, 1024, "if(id % 3 = 0, 300, pmod(xxhash64(id), 2048) + 1)"),
        (2047, 300, "if(id % 3 = 0, 300, pmod(xxhash64(id), 2047) + 1)"),
        (256, 256, "140L"),
    ],
    ids=["a_third_alike", "coarse_classes", "all_just_over_half"],
)
def test_offsets_are_contiguous_and_padding_is_low_across_length_distributions(
    spark, capacity, length_classes, length
):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "0L AS start", f"{length} AS length", f"{length} AS doc_tokens"
    )
    sequential_ids_hex = np.arange(2048, dtype="<u4").tobytes().hex()
    chunks_df = docs_df.selectExpr(
        "*", f"substr(X'{sequential_ids_hex}', 1, 4 * length) AS token_ids"
    )
    split_df = split_chunks_to_fit(chunks_df, capacity, length_classes).selectExpr(
        "*", "0 AS Offset"
    )
    sequence_lengths = defaultdict(int)
    chunks_by_doc = defaultdict(list)
    for row in (
        pack_chunks(split_df, capacity, length_classes)
        .orderBy("offset")
        .toArrow()
        .to_pylist()
    ):
        token_ids = np.frombuffer(row["token_ids"], "<u4")
        assert (row["offset"], row["start"], row["length"]) == (
            sequence_lengths[row["sequence_id"]],
            token_ids[0],
            len(token_ids),
        )
        sequence_lengths[row["sequence_id"]] += len(token_ids)
        chunks_by_doc[row["doc_id"]].append(token_ids)
    assert all(
        np.array_equal(np.sort(np.concatenate(chunks_by_doc[doc_id])), np.arange(size))
        for doc_id, _, size, _ in to_tuples(docs_df)
    )
    assert max(sequence_lengths.values()) <= capacity and sum(
        sequence_lengths.values()
    ) >= 0.985 * capacity * len(sequence_lengths)


def test_mixed_length_documents_are_packed_without_extra_splits(spark, medium_dir):
    chunks = to_tuples(
        queries.packed_pieces(spark, medium_dir).select(
            "start", "length", "sequence_id"
        )
    )
    starts, lengths, sequence_ids = zip(*chunks)
    assert all(start % 2048 == 0 for start in starts) and sum(
        lengths
    ) >= 0.99 * 2048 * len(set(sequence_ids))


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 2048"):
        pack_chunks(make_df(spark, "length bigint", [(5,), (length,)]))


def test_plan_beats_first_fit_decreasing_on_its_worst_case():
    demand = np.bincount(
        [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200, minlength=101
    )
    # First-fit decreasing needs 1,100 bins here.
    assert plan_patterns(demand) == {(51, 26, 23): 600, (27, 27, 23, 23): 300}


@settings(max_examples=100)
@given(st.lists(st.integers(0, 10**7) | st.integers(0, 3), min_size=1, max_size=40))
def test_plan_allocates_exactly_one_slot_per_item(counts):
    slots_by_size = Counter()
    for pattern, num_bins in plan_patterns(np.array([0, *counts])).items():
        assert 0 < sum(pattern) <= len(counts)
        slots_by_size.update(
            {size: count * num_bins for size, count in Counter(pattern).items()}
        )
    assert slots_by_size == Counter(dict(enumerate(counts, 1)))


@settings(max_examples=25)
@given(
    st.dictionaries(
        st.integers(5, 20), st.integers(1000, 10**5), min_size=3, max_size=3
    )
)
def test_column_generation_matches_brute_force_optimum(demand):
    sizes, quantities = np.array(sorted(demand.items())).T
    feasible_patterns = [
        counts for counts in product(range(5), repeat=3) if 0 < sizes @ counts <= 20
    ]
    bases = (np.array(basis).T for basis in combinations(feasible_patterns, 3))
    solutions = (
        np.linalg.solve(basis, quantities)
        for basis in bases
        if abs(np.linalg.det(basis)) > 0.5
    )
    min_bins = min(solution.sum() for solution in solutions if solution.min() > -1e-6)
    assert solve_relaxation(sizes, quantities, 20, gap=0)[1].sum() == pytest.approx(
        min_bins, abs=0.51
    )
