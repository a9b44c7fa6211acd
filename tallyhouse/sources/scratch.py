"""Materialize intermediate results to shared storage, so recovering from executor loss is cheap."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import HadoopFileSystem

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder on shared storage that exists for the lifetime of the application."""
    shared_folder = _get_shared_folder(spark)
    return HadoopFileSystem(spark, shared_folder).make_temporary(
        shared_folder, f"tallyhouse-{label}"
    )


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage and give Spark size statistics."""
    path = _new_intermediate_path(rows.sparkSession, label)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_partitioned(rows: DataFrame, label: str, flag_column: str) -> DataFrame:
    """Like :func:`materialize`, but partition the output by the non-null boolean ``flag_column``.

    Spark then has size statistics for each partition and can join a small one without a shuffle.
    """
    spark = rows.sparkSession
    path = _new_intermediate_path(rows.sparkSession, label)
    rows.write.partitionBy(flag_column).parquet(path)

    def read_partition(value: str) -> DataFrame:
        folders = filter(
            HadoopFileSystem(spark, path).exists, [f"{path}/{flag_column}={value}"]
        )
        return (
            spark.read.schema(rows.drop(flag_column).schema)
            .parquet(*folders)
            .selectExpr("*", f"{value} AS {flag_column}")
        )

    return read_partition("true").union(read_partition("false"))


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete results materialized in this context on exit, so long-running jobs do not accumulate files."""
    shared_folder = _get_shared_folder(spark)
    with HadoopFileSystem(spark, shared_folder).own_folder(
        shared_folder, "tallyhouse-step"
    ) as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def _new_intermediate_path(spark: SparkSession, label: str) -> str:
    return f"{_step_folder.get() or create_scratch_folder(spark, 'step')}/{label}-{uuid.uuid4().hex}"


def _get_shared_folder(spark: SparkSession) -> str:
    if (
        shared_folder := spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return shared_folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()
