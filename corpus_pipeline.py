"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage consumes the output of the previous stage, and all but the last return the document schema.
``sf_dir`` is the directory containing ``documents.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.llm.decontamination import find_leaks
from tallyhouse.llm.fertility import flag_fertility_outliers, measure_fertility
from tallyhouse.llm.jaccard_join import deduplicate_by_similarity
from tallyhouse.llm.queries import build_packing_report, read_table
from tallyhouse.llm.secret_scan import (
    find_secrets,
    generate_training_samples,
    redact_secrets,
    train_markov_model,
)
from tallyhouse.llm.tokens import PIECE_BPE, vocabulary_path
from tallyhouse.sources.scratch import materialize

# Any other columns are dropped by the first stage that receives them.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and fall within their language's token fertility bounds."""
    fertility_df = measure_fertility(
        docs.select(*DOCUMENT_COLUMNS), vocabulary_path(PIECE_BPE)
    )
    return (
        flag_fertility_outliers(fertility_df).filter("kept").select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near-duplicates."""
    return deduplicate_by_similarity(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    scanned_df = find_leaks(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return scanned_df.filter("size(leaks) = 0").drop("leaks")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. No documents are dropped."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    redacted_df = redact_secrets(
        find_secrets(docs, train_markov_model(generate_training_samples(docs)))
    )
    return redacted_df.withColumn(
        "n_chars", expr("if(size(secrets) > 0, length(text), n_chars)")
    ).drop("secrets")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 2,048-token sequence."""
    return build_packing_report(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
