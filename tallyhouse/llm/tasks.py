"""Helpers for running functions on size-limited Arrow batches of text inside Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, expr, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import identifier
from tallyhouse.llm.arrays import slices_by_weight, run_start_mask
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.scratch import create_scratch_folder

PACKAGE = "tallyhouse"
TEXT_EXPR = "coalesce(make_valid_utf8(text), '')"
MAX_BATCH_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, np.ndarray | pa.Array | list]

_package_upload_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size, skipping any step already done."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 4 * MAX_BATCH_BYTES)
    archive_name = f"{PACKAGE}.zip"
    with _package_upload_lock:
        if any(
            path.endswith(f"/{archive_name}") for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_module_sources(resources.files(PACKAGE), PACKAGE):
                archive.writestr(name, source)
        path = f"{create_scratch_folder(spark, 'package')}/{archive_name}"
        fs = HadoopFileSystem(spark, path)
        fs.publish(path, buffer.getvalue())
        spark.sparkContext.addPyFile(fs.qualify(path))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` as valid, non-null UTF-8."""
    return docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", f"{TEXT_EXPR} AS text")


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names``, which must be lowercase and are matched case-insensitively."""
    return [
        col(identifier(column)) for column in df.columns if column.lower() not in names
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    while name in map(str.lower, df.columns):
        name = f"_{name}"
    return name


def with_text_columns(
    docs: DataFrame, compute: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to batches of texts. Only the text is sent to Python."""
    prepare_workers(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(compute(texts[row_slice]), arrow_schema)
            for row_slice in text_batch_slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return docs.select(
        *columns_except(docs, *spark_schema.names),
        inline(array(compute_columns(expr(TEXT_EXPR)))),
    )


def text_batch_slices(texts: pa.Array) -> Iterator[slice]:
    return slices_by_weight(pc.binary_length(texts).to_numpy(), MAX_BATCH_BYTES)


def split_batches(batches: Batches) -> Batches:
    """Split batches to limit the number of ``text`` bytes in each."""
    for batch in batches:
        for row_slice in text_batch_slices(batch["text"]):
            yield batch[row_slice]


def group_offsets(batch: pa.RecordBatch, key_cols: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, then the row count. Keys must be numeric and non-null."""
    return np.append(
        np.flatnonzero(run_start_mask(*(batch[name].to_numpy() for name in key_cols))),
        batch.num_rows,
    )


def rebatch_by_key(batches: Batches, key_cols: Sequence[str]) -> Batches:
    """Rebatch sorted input so that no key spans two batches. A batch may still contain many small groups."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(group_offsets(batch, key_cols)[-2])
        if (
            last_group_start
            or buffered
            and any(buffered[0][name][0] != batch[name][0] for name in key_cols)
        ):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _iter_module_sources(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
