"""Test SimHash and Hamming search against brute force, and leak detection on synthetic benchmark items."""

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import MatchConfig, find_leaks
from tallyhouse.llm.simhash import HammingIndex, sliding_fingerprints
from tests.llm.corpus import documents, edited, make_edge_case_docs, generate_text
from tests.support import bag, make_df, get_physical_plan, to_tuples

BENCHMARK_ITEMS = [
    (item_id, generate_text(("item", item_id), length))
    for item_id, length in enumerate([*range(8, 70, 2), 300])
]
EDGE_CASE_BENCHMARK_ITEMS = [
    (100, None),
    (101, ""),
    (102, "one"),
    BENCHMARK_ITEMS[0],
    (None, "Die Straße ist groß, sagt «Jörg» heute"),
]


def benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


def test_sliding_fingerprints_match_bitwise_majority_per_window():
    hashes = np.random.default_rng(0).integers(0, 2**64, 4500, np.uint64)
    hashes[1000:1400] = 2**64 - 1
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    widths = [1, 14, 33, 255, 256, 5000]
    for selected_widths in (widths[:4], widths):
        for width, fingerprints in zip(
            selected_widths, sliding_fingerprints(hashes, selected_widths)
        ):
            majorities = (
                2 * bits[i : i + width].sum(axis=0) > width
                for i in range(len(hashes) - width + 1)
            )
            assert fingerprints.tolist() == [
                int.from_bytes(np.packbits(mask[::-1]).tobytes()) for mask in majorities
            ]


@pytest.mark.parametrize("radius", [0, 3, 11, 13])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    indexed_hashes = np.tile(rng.integers(0, 2**64, 100, np.uint64), 2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 17, replace=False))
        for n in range(4000)
    ]
    query_hashes = rng.choice(indexed_hashes, 4000) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(
        np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius
    )
    assert HammingIndex(indexed_hashes, radius).search(query_hashes) == set(
        map(tuple, expected.tolist())
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {"block_bytes": 70_000}, {"matching": MatchConfig(width_step=1)}],
    ids=["default", "benchmark_in_blocks", "a_width_per_length"],
)
def test_locates_all_leaks_without_flagging_clean_documents(spark, settings):
    docs = [
        (
            n,
            f"{generate_text(n, n)}\n{text.upper().replace(' ', ', ')}!{generate_text(-n, n % 3)}",
        )
        for n, text in BENCHMARK_ITEMS
    ]
    expected = [
        (item_id, (item_id, item_id, len(text.split()), 1.0))
        for item_id, text in BENCHMARK_ITEMS
    ]
    docs += [
        (
            200,
            f"{BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[0][1]} {BENCHMARK_ITEMS[1][1]}",
        ),
        (201, "DIE STRASSE IST GROSS – SAGT “JÖRG” HEUTE"),
    ]
    expected += [(200, (0, 10, 8, 1.0), (1, 0, 10, 1.0)), (201, (None, 0, 7, 1.0))]
    clean_docs = [
        *make_edge_case_docs(),
        (300, " ".join(reversed(BENCHMARK_ITEMS[20][1].split()))),
        (301, BENCHMARK_ITEMS[20][1][:100]),
    ]
    leaks_df = find_leaks(
        documents(spark, docs + clean_docs),
        benchmark(spark, BENCHMARK_ITEMS + EDGE_CASE_BENCHMARK_ITEMS),
        **settings,
    )
    actual = bag(
        (row.doc_id, *map(tuple, row.leaks))
        for row in leaks_df.select("doc_id", "leaks").collect()
    )
    assert actual == bag(expected + [(doc_id,) for doc_id, _ in clean_docs])


def test_detects_near_duplicate_leaks(spark):
    edited_docs = [
        (
            item_id,
            f"{generate_text(n, 30)} {edited(text, n, 1)} {generate_text(-n, 30)}",
        )
        for item_id, text in BENCHMARK_ITEMS[11:]
        for n in range(5)
    ]
    leaks_df = find_leaks(
        documents(spark, edited_docs), benchmark(spark, BENCHMARK_ITEMS)
    )
    fuzzy_matches_df = leaks_df.filter(
        "exists(leaks, leak -> leak.item_id = doc_id AND leak.similarity < 1)"
    )
    assert fuzzy_matches_df.count() >= 0.9 * len(edited_docs)


def test_shingles_are_weighted_by_word_byte_length(spark):
    docs_df = documents(spark, [(1, "aaaa bbb cc d x")])
    benchmark_df = benchmark(spark, [(1, "aaaa bbb cc d eeeee")])
    assert to_tuples(
        find_leaks(docs_df, benchmark_df, MatchConfig(radius=30)).select(
            "leaks.similarity"
        )
    ) == [([15 / (15 + 2 + 6)],)]


def test_empty_benchmark_flags_no_documents(spark):
    assert (
        find_leaks(documents(spark, make_edge_case_docs()), benchmark(spark, []))
        .filter("size(leaks) > 0")
        .isEmpty()
    )


def test_flags_contaminated_sample_documents_without_shuffle(spark, medium_dir):
    items = [
        text.casefold()
        for _, text in to_tuples(queries.read_table(spark, medium_dir, "benchmark"))
    ]
    docs = to_tuples(queries.read_table(spark, medium_dir).select("doc_id", "text"))
    report_df = queries.benchmark_leaks(spark, medium_dir)
    contaminated_ids = [
        (doc_id,)
        for doc_id, text in docs
        if any(item in text.casefold() for item in items)
    ]
    assert (
        bag(report_df.filter("contaminated").select("doc_id"))
        == bag(contaminated_ids)
        != bag([])
    )
    assert "Exchange" not in get_physical_plan(report_df)
