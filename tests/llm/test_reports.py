"""Test all reports on edge-case and empty tables, exact reports against reference SQL, and the pipeline end to end."""

from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from tallyhouse.llm import queries, sql
from tests.llm.corpus import edited, make_edge_case_docs, generate_text, write_corpus
from tests.support import assert_matches_sql, bag

REPORTS = [
    queries.token_records,
    queries.byte_balanced_shards,
    queries.secret_spans,
    queries.near_duplicate_classes,
    queries.fertility_verdicts,
    queries.passage_removals,
    queries.packed_pieces,
    queries.benchmark_leaks,
    queries.predicted_languages,
    queries.license_labels,
]
BENCHMARK_TEXT = generate_text("item", 30)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        make_edge_case_docs(),
        [(1, BENCHMARK_TEXT), (None, None)],
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), [])


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report_covers_all_edge_case_rows_and_handles_empty_input(
    spark, odd_corpus, empty_corpus, report
):
    with ThreadPoolExecutor() as pool:
        edge_case_table, empty_table = pool.map(
            lambda data_dir: report(spark, data_dir).toArrow(),
            (odd_corpus, empty_corpus),
        )
    rows = [
        row
        for row in edge_case_table.to_pylist()
        if report is not queries.packed_pieces or row["start"] == 0
    ]
    assert bag((row["doc_id"],) for row in rows) == bag(
        (doc_id,) for doc_id, _ in make_edge_case_docs()
    )
    assert (
        empty_table.num_rows,
        empty_table.schema.names,
        empty_table.schema.types,
    ) == (0, edge_case_table.schema.names, edge_case_table.schema.types)


@pytest.mark.parametrize("folder", ["medium_dir", "empty_corpus"])
@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (queries.passage_removals, sql.PASSAGE_REMOVALS),
        (queries.near_duplicate_classes, sql.NEAR_DUPLICATE_CLASSES),
    ],
    ids=["passage_removals", "near_duplicate_classes"],
)
def test_exact_report_matches_reference_sql(spark, request, folder, report, expected):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(report(spark, data_dir), expected, data_dir)


def test_pipeline_applies_all_stages_and_packs_clean_documents(
    spark, tmp_path, library_ids
):
    clean_docs = {doc_id: generate_text(doc_id, 150 + doc_id) for doc_id in range(40)}
    # The password is a dummy value for this test.
    secret_template = (
        f"{generate_text('before', 200)} password=%s {generate_text('after', 200)}"
    )
    dirty_docs = [
        (100, " | ".join(generate_text("table", 200).upper().split())),
        (101, clean_docs[1]),
        (102, edited(clean_docs[2], 0, 1)),
        (103, f"{generate_text('leak', 90)} {BENCHMARK_TEXT}"),
        (104, secret_template % "hunter22"),
        (3, clean_docs[3]),
        (None, None),
    ]
    packed_df = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, [*clean_docs.items(), *dirty_docs], [(1, BENCHMARK_TEXT)]
        ),
    )
    expected = clean_docs | {104: secret_template % "[SECRET]"}
    checksums = [
        (doc_id, crc32(np.array([*library_ids(text), 1], "<u4")))
        for doc_id, text in expected.items()
    ]
    assert bag(packed_df.select("doc_id", "ids_crc32")) == bag(checksums)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_returns_document_columns_for_edge_case_and_empty_input(
    spark, odd_corpus, empty_corpus, name, stage
):
    def run_stage(data_dir):
        return stage(spark, queries.read_table(spark, data_dir), data_dir).toArrow()

    with ThreadPoolExecutor() as pool:
        edge_case_table, empty_table = pool.map(run_stage, (odd_corpus, empty_corpus))
    assert (
        tuple(edge_case_table.schema.names)
        == tuple(empty_table.schema.names)
        == corpus_pipeline.DOCUMENT_COLUMNS
    )
    assert 9100 in edge_case_table["doc_id"].to_pylist() and empty_table.num_rows == 0
