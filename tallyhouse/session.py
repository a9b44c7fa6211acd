"""SparkSession configuration and helpers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed join partitions, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs run many short queries, so share the codegen cache and skip per-column call site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` in a copy of its session, with SQL config overrides that do not affect concurrent steps."""
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    inherited_settings = dict(
        spark.conf.getAll.items() - new_session.conf.getAll.items()
    )
    # With artifact isolation enabled, each new session would recompile its generated code.
    for name, value in {
        **inherited_settings,
        "spark.sql.artifact.isolation.enabled": "false",
        **settings,
    }.items():
        new_session.conf.set(name, value)
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently so that large tables do not block small ones.

    Waits for all steps to finish, then raises the first exception in submission order, if any.
    """
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max_workers=len(targets) or 1) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]
