"""Test Viterbi decoding against the standard recurrence, span labelling on synthetic languages, and held-out accuracy."""

from zlib import crc32

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.viterbi import best_path
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_docs, generate_text
from tests.support import bag, make_df, to_tuples

SYLLABLES_BY_LANGUAGE = {
    "en": SYLLABLES,
    "fi": "ka ki uu ää la ssa nen to va mi ja yö".split(),
    "ru": "ра но сто ли ве ка ни по ть ем про ост".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 100, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for n in range(20)
    ]
    rows += [
        (None, None, "xx"),
        (1, "123", "xx"),
        (2, "unlabelled", None),
        (None, "the", "en"),
    ]
    return train_language_model(
        make_df(spark, "doc_id bigint, text string, lang string", rows)
    )


@pytest.mark.parametrize(
    ("labels", "steps", "penalty"),
    [(1, 5, 3), (3, 1, 3), (3, 40, 0), (4, 2500, 6), (2, 1024, 40)],
)
def test_best_path_score_matches_reference_viterbi(labels, steps, penalty):
    for seed in range(5):
        scores = np.random.default_rng(seed).integers(-9, 1, (labels, steps))
        best_scores = np.zeros(labels, int)
        for step_scores in scores.T:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + step_scores
            )
        runs = best_path(scores, penalty)
        assert [step for _, start, end in runs for step in range(start, end)] == list(
            range(steps)
        )
        assert (
            sum(scores[label, start:end].sum() - penalty for label, start, end in runs)
            + penalty
            == best_scores.max()
        )


def test_labels_spans_in_mixed_language_text(spark, model):
    segments = [
        (lang, generate_text("mixed", num_words, SYLLABLES_BY_LANGUAGE[lang]))
        for lang, num_words in [("fi", 20), ("en", 90), ("ru", 1)]
    ]
    text = "😀 " + " - ".join(segment for _, segment in segments).upper() + "!"
    (row,) = identify_languages(documents(spark, [(1, text)]), model).collect()
    assert [
        (span.lang, text[span.start : span.end].lower()) for span in row.spans
    ] == segments
    letter_counts = [sum(map(str.isalpha, segment)) for _, segment in segments]
    assert (row.lang_pred, row.score) == (
        "en",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )


def test_single_foreign_word_starts_span_only_with_low_switch_penalty(spark, model):
    docs_df = documents(spark, [(1, "thing shed or kala when string")])
    span_counts = [
        len(identify_languages(docs_df, model, penalty).first().spans)
        for penalty in (20, 1)
    ]
    assert span_counts == [1, 3]


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    docs = [*make_edge_case_docs(), (1, "ελληνικά")]
    rows = to_tuples(
        identify_languages(documents(spark, docs), model).select(
            "text", "lang_pred", "score"
        )
    )
    assert (
        len(rows) == len(docs)
        and ("ελληνικά", "en", 0) in rows
        and model.languages == ("en", "fi", "ru")
    )
    for text, lang, score in rows:
        assert (
            lang in SYLLABLES_BY_LANGUAGE
            if any(map(str.isalpha, text or ""))
            else lang == "und"
        ) and 0 <= score <= 1


def test_language_is_undetermined_without_training_data(spark):
    docs_df = documents(spark, [(1, "some words")]).selectExpr(
        "*", "string(NULL) AS lang"
    )
    assert bag(
        identify_languages(docs_df, train_language_model(docs_df)).select(
            "lang_pred", "score"
        )
    ) == bag([("und", 0)])


def test_predicts_language_of_held_out_sample_documents(spark, medium_dir):
    predictions_df = queries.predicted_languages(spark, medium_dir).join(
        queries.read_table(spark, medium_dir), "doc_id"
    )
    rows = to_tuples(
        predictions_df.selectExpr("doc_id", "held_out", "lang_pred = lang")
    )
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _ in rows
    )
    assert np.mean([is_correct for _, held_out, is_correct in rows if held_out]) >= 0.98
