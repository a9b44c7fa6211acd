"""Test text and tokeniser metrics against a Python reference, and outlier filtering on synthetic prose and junk."""

import base64
import math
import re
from collections import Counter
from random import Random
from statistics import fmean

import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import queries
from tallyhouse.llm.fertility import flag_fertility_outliers, measure_fertility
from tests.llm.corpus import documents, make_edge_case_docs, generate_text, words_of
from tests.support import to_tuples

CYRILLIC_SYLLABLES = "ра но сто ли ве ка ни по ть ем про ост".split()


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_entropy(ids):
    def entropy(window):
        return -sum(
            n / len(window) * math.log(n / len(window), len(window))
            for n in Counter(window).values()
        )

    return (
        fmean(entropy(ids[: start + 64][-64:]) for start in range(0, len(ids), 64))
        if len(ids) > 1
        else 0
    )


def test_metrics_match_per_document_reference(spark, piece_bpe):
    tokenizer = SentencePieceProcessor(model_file=piece_bpe)
    docs = [
        *make_edge_case_docs(),
        (1, "a b c\n<a b c>\na b c\n#1 | $2 & 3% *"),
        (2, "x y a b"),
        (3, "c d x y a b c"),
    ]
    rows = measure_fertility(documents(spark, docs), piece_bpe).collect()
    assert len(rows) == len(docs)
    for row in rows:
        text = row.text or ""
        ids = tokenizer.encode(text)
        num_fallback_tokens = sum(
            tokenizer.is_byte(id_) and not tokenizer.decode([id_]).isspace()
            for id_ in ids
        )
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == reference_counts(text)
        expected = (
            len(ids),
            len(text) / max(len(ids), 1),
            num_fallback_tokens / max(len(ids), 1),
            reference_entropy(ids),
        )
        assert (
            row.n_tokens,
            row.chars_per_token,
            row.fallback_share,
            row.token_entropy,
        ) == pytest.approx(expected)


def test_rejects_heavily_duplicated_junk_and_keeps_prose_in_each_script(
    spark, piece_bpe
):
    rng = Random(0)
    clean_texts = [generate_text(n, 60 + 5 * n) for n in range(40)] + [
        generate_text(n, 60 + 5 * n, CYRILLIC_SYLLABLES) for n in range(40)
    ]
    metric_by_junk_text = {
        " ".join(
            base64.b64encode(rng.randbytes(9)).decode() for _ in range(100)
        ): "chars_per_token",
        " ".join(
            word + "🦩" * (n % 9 == 0)
            for n, word in enumerate(generate_text("birds", 200).split())
        ): "fallback_share",
        " the ".join(generate_text("list", 300).split()): "token_entropy",
    }
    docs_df = documents(
        spark,
        enumerate([*clean_texts, *list(metric_by_junk_text) * 70, "too short", None]),
    )
    flagged_df = flag_fertility_outliers(
        measure_fertility(docs_df.selectExpr("*", "string(NULL) AS lang"), piece_bpe)
    )
    rows = to_tuples(flagged_df.select("text", "script", "kept", "outside"))
    assert {text for text, _, is_kept, _ in rows if is_kept} == set(clean_texts)
    assert all(
        metric_by_junk_text[text] in outlier_metrics
        for text, _, _, outlier_metrics in rows
        if text in metric_by_junk_text
    )
    assert {script for _, script, _, _ in rows} == {"Latin", "Cyrillic", "None"}


def test_filter_results_match_sample_quality_labels(spark, large_dir):
    verdicts_df = queries.fertility_verdicts(spark, large_dir).filter("NOT base_failed")
    labelled_df = verdicts_df.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        to_tuples(
            labelled_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert pass_rates[1] >= 0.995 and pass_rates[0] <= 0.05
