"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jaccard_join
from tallyhouse.llm.jaccard_join import (
    deduplicate_by_similarity,
    find_similarity_classes,
)
from tallyhouse.llm.minhash import MinHashConfig, probability_above_threshold
from tests.llm.corpus import (
    documents,
    edited,
    make_edge_case_docs,
    generate_text,
    words_of,
)
from tests.support import bag


def corpus():
    """Build a corpus of borderline near-duplicates, a transitive chain, a dense cluster, exact duplicates and edge cases."""
    texts = [
        edited(generate_text(seed, 120), (seed, num_edits), num_edits)
        for seed in range(15)
        for num_edits in range(5)
    ]
    chain_words = generate_text("chain", 400).split()
    numbered_words = [f"w{i}" for i in range(54)]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 10)]
    texts += [
        edited(generate_text("crowd", 150), seed, seed % 3 + 1) for seed in range(90)
    ]
    # Sharing 40 of 50 shingles meets the threshold exactly; 39 falls just below it.
    texts += [
        " ".join(numbered_words),
        " ".join(numbered_words[:44]),
        " ".join(numbered_words[11:]),
        "two \n words",
    ]
    texts += [texts[0]] * 100
    return [*zip(range(len(texts), 0, -1), texts), *make_edge_case_docs()]


def shingle_set(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def reference_duplicate_classes(docs):
    """Return each row's connected component and degree in the similarity graph."""
    shingle_sets = [shingle_set(text) for _, text in docs]
    adjacency = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if 9 * len(a & b) >= 4 * (len(a) + len(b))
        }
        for a in shingle_sets
    ]
    components = []
    for reachable in adjacency:
        while (
            expanded := set().union(*(adjacency[node] for node in reachable))
        ) != reachable:
            reachable = expanded
        components.append(frozenset(reachable))
    return components, [len(neighbours) - 1 for neighbours in adjacency]


def get_min_doc_id(docs, row_indices):
    return min(
        (docs[i][0] for i in row_indices if docs[i][0] is not None), default=None
    )


@pytest.mark.parametrize(
    "block_texts", [1024, 8, 1], ids=["whole_buckets", "tiles", "every_bucket_crowded"]
)
def test_components_and_degrees_match_brute_force(spark, block_texts):
    docs = corpus()
    expected = [
        (doc[0], get_min_doc_id(docs, component), degree)
        for doc, component, degree in zip(docs, *reference_duplicate_classes(docs))
    ]
    assert bag(
        find_similarity_classes(documents(spark, docs), block_texts=block_texts)
    ) == bag(expected)


@pytest.mark.parametrize("block_texts", [1024, 8], ids=["whole_buckets", "tiles"])
def test_deduplication_keeps_one_full_row_per_component(spark, block_texts):
    docs = corpus()
    input_df = documents(spark, docs)
    deduplicated_df = deduplicate_by_similarity(input_df, block_texts=block_texts)
    assert deduplicated_df.columns == input_df.columns
    assert bag(deduplicated_df.select("doc_id")) == bag(
        (get_min_doc_id(docs, component),)
        for component in set(reference_duplicate_classes(docs)[0])
    )


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    original_verified_links = jaccard_join._verified_links
    tile_row_counts = []

    def spy_verified_links(docs_df, texts_df, tiles_df, minhash):
        tile_row_counts.append(tiles_df.count())
        return original_verified_links(docs_df, texts_df, tiles_df, minhash)

    monkeypatch.setattr(jaccard_join, "_verified_links", spy_verified_links)
    base_text = generate_text("page", 100)
    cluster_docs = [
        (doc_id, f"{base_text} visitor{doc_id % 1500}") for doc_id in range(2000)
    ]
    result_df = find_similarity_classes(documents(spark, cluster_docs), block_texts=64)
    assert bag(result_df) == bag((doc_id, 0, 1999) for doc_id, _ in cluster_docs)
    # Allow for a few chance collisions in small buckets. A single oversized bucket would exceed this limit.
    assert len(tile_row_counts) == 1 and tile_row_counts[0] <= 16


def test_similarities_match_exact_jaccard_of_shingle_sets():
    texts = [text or "" for _, text in corpus()]
    shingle_sets = list(map(shingle_set, texts))
    expected = [
        len(left & right) / len(left | right)
        for left, right in zip(shingle_sets, shingle_sets[1:])
    ]
    assert (
        MinHashConfig().similarities(pa.array(texts[:-1]), pa.array(texts[1:])).tolist()
        == expected
    )


def test_posterior_matches_numerical_integration():
    similarity = (np.arange(200_000) + 0.5) / 200_000
    for num_matches, num_compared in [(0, 20), (12, 20), (150, 200), (200, 200)]:
        likelihood = similarity**num_matches * (1 - similarity) ** (
            num_compared - num_matches
        )
        expected = likelihood[similarity >= 0.8].sum() / likelihood.sum()
        assert probability_above_threshold(
            0.8, num_matches, num_compared
        ) == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize(("shared", "survivors"), [(80, 2000), (50, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    word_ranges = range(94), range(90 - shared, 184 - shared)
    texts = [
        " ".join(f"{pair_id}.{word}" for word in words)
        for pair_id in range(2000)
        for words in word_ranges
    ]
    minhash = MinHashConfig()
    similarity = shared / (180 - shared)
    signatures = minhash.signatures(*minhash.shingles(pa.array(texts)))
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert estimates.var() == pytest.approx(
        similarity * (1 - similarity) / minhash.length, rel=0.15
    )
    assert (
        len(
            minhash.plausible(signatures, np.arange(0, 4000, 2), np.arange(1, 4000, 2))[
                0
            ]
        )
        == survivors
    )
