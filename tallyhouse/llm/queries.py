"""Report queries that run each corpus operator with production settings on a directory of Parquet tables.

The directory contains ``documents.parquet`` and, for decontamination, ``benchmark.parquet``. Reports use
counts and checksums instead of texts and token ids, so that two runs can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace, sha2, trim

from tallyhouse.functions.sql import aliased_columns
from tallyhouse.llm.decontamination import find_leaks
from tallyhouse.llm.fertility import BANDS, flag_fertility_outliers, measure_fertility
from tallyhouse.llm.jaccard_join import find_similarity_classes
from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.licenses import find_licenses
from tallyhouse.llm.packing import chunk_documents, split_chunks_to_fit, pack_chunks
from tallyhouse.llm.records import read_records, write_records
from tallyhouse.llm.repeated_passages import remove_repeated_passages
from tallyhouse.llm.secret_scan import (
    KNOWN_SECRET_RULES,
    RANDOM_TOKEN_RULE,
    find_secrets,
    generate_training_samples,
    train_markov_model,
)
from tallyhouse.llm.sharding import shard_by_bytes
from tallyhouse.llm.tokens import BYTE_BPE, PIECE_BPE, vocabulary_path
from tallyhouse.sources.scratch import create_scratch_folder

SHARDS = 8
RECORD_END_ID = 0
PACKED_END_ID = 1
HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_records(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as framed token records, read them back, and return one summary row per record."""
    folder = create_scratch_folder(spark, "records")
    write_records(
        read_table(spark, data_dir),
        folder,
        vocabulary_path(BYTE_BPE, tokenizer_dir),
        RECORD_END_ID,
    )
    return read_records(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def byte_balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = SHARDS
) -> DataFrame:
    """Report each document's shard and slot. Shards are balanced by bytes, so adding one could reassign any row."""
    return shard_by_bytes(
        read_table(spark, data_dir).select("doc_id", "text"), n_shards
    ).select(
        "doc_id",
        "size",
        *aliased_columns(text_crc32="crc32(coalesce(text, ''))", law="'bytes'"),
        "shard",
        "slot",
        *aliased_columns(grown_shard="CAST(NULL AS int)"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's known-secret counts by kind, a digest of those spans, and all spans as ``kind:start:end``."""
    docs = read_table(spark, data_dir)

    def format_spans(spans: str) -> str:
        return f"concat_ws(',', transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)))"

    counts = {
        f"n_{rule.kind}": f"bigint(size(filter(secrets, s -> s.kind = '{rule.kind}')))"
        for rule in KNOWN_SECRET_RULES
    }
    known_spans = format_spans(
        f"filter(secrets, s -> s.kind <> '{RANDOM_TOKEN_RULE.kind}')"
    )
    with_secrets = find_secrets(
        docs, train_markov_model(generate_training_samples(docs))
    )
    return with_secrets.select(
        "doc_id",
        *aliased_columns(
            **counts,
            base_sha256=f"sha2({known_spans}, 256)",
            spans=format_spans("secrets"),
        ),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate class and link count at a Jaccard threshold of 0.8 on five-word shingles."""
    return find_similarity_classes(read_table(spark, data_dir))


def fertility_verdicts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's text statistics, tokeniser metrics and whether it passes the quality filters."""
    docs = read_table(spark, data_dir).select("doc_id", "lang", "text")
    with_flags = flag_fertility_outliers(
        measure_fertility(docs, vocabulary_path(PIECE_BPE, tokenizer_dir)).drop("text")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return with_flags.select(
        "doc_id", *count_columns, "base_failed", "kept", "outside", "script", *BANDS
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and report each document's removed word count and a digest of the remaining words."""
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_passages(read_table(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document chunk after packing into 2,048-token sequences."""
    return build_packing_report(read_table(spark, data_dir), tokenizer_dir)


def build_packing_report(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs``, replacing each chunk's token ids with their checksum."""
    chunks = split_chunks_to_fit(
        chunk_documents(docs, vocabulary_path(BYTE_BPE, tokenizer_dir), PACKED_END_ID)
    )
    return pack_chunks(
        chunks.selectExpr(
            "doc_id", "start", "length", "crc32(token_ids) AS ids_crc32", "doc_tokens"
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, number of matched benchmark items and best match."""
    with_leaks = find_leaks(
        read_table(spark, data_dir).select("doc_id", "text"),
        read_table(spark, data_dir, "benchmark"),
    )
    best_match = (
        "get(filter(leaks, leak -> leak.similarity = array_max(leaks.similarity)), 0)"
    )
    return with_leaks.select(
        "doc_id",
        *aliased_columns(
            contaminated="size(leaks) > 0",
            n_items="bigint(size(leaks))",
            item_id=f"{best_match}.item_id",
            similarity="coalesce(array_max(leaks.similarity), 0)",
        ),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` quarter of the corpus."""
    docs = read_table(spark, data_dir).select(
        "doc_id", "lang", "text", *aliased_columns(held_out=HOLDOUT_CONDITION)
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    spans = "concat_ws(',', transform(spans, span -> concat_ws(':', span.lang, span.start, span.end)))"
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", *aliased_columns(spans=spans)
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions and labels of licence names in each document, and the labels of all matched templates."""
    with_licenses = find_licenses(read_table(spark, data_dir).select("doc_id", "text"))
    return with_licenses.selectExpr(
        "*", "filter(licenses, found -> found.form = 'name') AS names"
    ).select(
        "doc_id",
        "n_words",
        *aliased_columns(
            n_base="bigint(size(names))",
            first_word="array_min(names.first_word)",
            last_word="array_max(names.first_word)",
            base_labels="concat_ws(',', sort_array(array_distinct(names.label)))",
            labels="concat_ws(',', sort_array(array_distinct(licenses.label)))",
            score="coalesce(array_max(licenses.score), 0)",
        ),
    )
