"""Small synthetic corpora for tests."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_arrow_table, make_df

Doc = tuple[int | None, str | None]

SYLLABLES = "an ble ed en er he in ing ly nd on or ou re sh st th ti tion wh".split()
# Names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = """
    size shard slot start length offset sequence_id secrets leaks found licenses n_words kept Score spans
    bands script block copies digest row_key node part major doc piece content value label held_out
""".split()


def generate_text(
    seed: object, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edited(text: str, seed: object, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = Random(str(seed)), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  words \n",
    "12345 !!! ...",
    "a\0b \0 \0\0\0\0\0\0\0\0\0",
    "it's <|endoftext|> here  <|endoftext|>x 'll",
    "no\xa0 break  spaces　 and\x85 lines  é è \x1c x",
    "Привет, мир! 你好，世界 😀 👩‍👩‍👧 İstanbul STRAßE é",
    "\N{BYTE ORDER MARK}marked\r\nline\nline\r\nline\n\n \n",
    "x" * 5000 + " " + "x" * 4999 + "y",
    "again " * 300,
]


def make_edge_case_docs() -> list[Doc]:
    """Return documents covering edge-case texts, a very long text, extreme and null IDs, and duplicate rows and IDs."""
    duplicate_text = generate_text("twice", 70)
    return [
        *enumerate(EDGE_CASE_TEXTS, 9000),
        (9100, generate_text("long", 40_000)),
        (9101, duplicate_text),
        (9101, duplicate_text),
        (9101, generate_text("same id", 60)),
        (None, duplicate_text),
        (None, None),
        (None, generate_text("no id", 80)),
        (-(2**63), generate_text("lowest", 55)),
        (2**63 - 2, generate_text("highest", 55)),
    ]


def documents(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns that collide with operator column names."""
    docs_df = make_df(spark, "doc_id bigint, text string", docs).repartition(3)
    return docs_df.selectExpr(
        "*", *(f"'other' AS `{name}`" for name in (*CLASHING_COLUMNS, "a.b"))
    )


def write_corpus(
    output_dir: Path, docs: Iterable[Doc], benchmark_items: Iterable[Doc] = ()
) -> str:
    """Write the ``documents`` and ``benchmark`` tables and return the directory. Every fifth document has null metadata."""
    extra_fields = ", ".join(f"`{name}` int" for name in CLASHING_COLUMNS)
    rows = [
        (
            *doc,
            *(("en", "web", len(doc[1] or "")) if index % 5 else (None,) * 3),
            *(0 for _ in CLASHING_COLUMNS),
        )
        for index, doc in enumerate(docs)
    ]
    schema = f"doc_id bigint, text string, lang string, source string, n_chars bigint, {extra_fields}"
    pq.write_table(make_arrow_table(schema, rows), output_dir / "documents.parquet")
    pq.write_table(
        make_arrow_table("item_id bigint, text string", benchmark_items),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)
