"""Parallel JDBC reads and writes for relational database tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

CONFIG_PREFIX = "spark.tallyhouse.jdbc."
BATCH_SIZE = 10_000
MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC URL, connection properties (such as user and password) and the number of parallel connections."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(
        cls, spark: SparkSession, default_url: str | None = None
    ) -> Database:
        """The database at ``spark.tallyhouse.jdbc.url``. The other settings with that prefix are its properties."""
        settings = spark.conf.getAll.items()
        jdbc_options = {
            key.removeprefix(CONFIG_PREFIX): value
            for key, value in settings
            if key.startswith(CONFIG_PREFIX)
        }
        if not (url := jdbc_options.pop("url", default_url)):
            raise RuntimeError(
                f"set {CONFIG_PREFIX}url to a database that all executors can reach"
            )
        return cls(url, jdbc_options)


def replace_rows(rows: DataFrame, database: Database, table: str) -> int:
    """Truncate or create the table, insert ``rows`` and return the row count.

    Each task commits independently, so losing an executor right after a commit can insert duplicates
    when the task is retried. The row count is therefore verified, and the write is retried on a mismatch.
    """
    expected_count = rows.count()
    writer = rows.repartition(database.connections).write.options(
        truncate=True, batchsize=BATCH_SIZE
    )
    for _ in range(MAX_WRITE_ATTEMPTS):
        writer.jdbc(
            database.url, table, mode="overwrite", properties=dict(database.properties)
        )
        actual_count = _count(rows.sparkSession, database, table)
        if actual_count == expected_count:
            return actual_count
    raise RuntimeError(
        f"{table} holds {actual_count} rows after writing {expected_count}"
    )


def scan_table(
    spark: SparkSession, database: Database, table: str, split_by: str
) -> DataFrame:
    """Read a table in parallel, partitioned into equal ranges of the integer or date column ``split_by``.

    Partition bounds come from a MIN/MAX query. Rows with a null partition column are included.
    """
    reader = spark.read.option("fetchsize", BATCH_SIZE)
    properties = dict(database.properties)
    unpartitioned_df = reader.jdbc(database.url, table, properties=properties)
    partition_column = {name.lower(): name for name in unpartitioned_df.columns}[
        split_by.lower()
    ]
    dialect = getattr(
        spark.sparkContext._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
    ).get(database.url)
    quoted_column = dialect.quoteIdentifier(partition_column)
    lower_bound, upper_bound = _query_aggregates(
        spark,
        database,
        table,
        f"MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest",
    )
    if lower_bound is None:
        return unpartitioned_df
    partition_options = {
        "lowerBound": str(lower_bound),
        "upperBound": str(upper_bound),
        "numPartitions": database.connections,
    }
    return reader.options(partitionColumn=partition_column, **partition_options).jdbc(
        database.url, table, properties=properties
    )


def _count(spark: SparkSession, database: Database, table: str) -> int:
    return int(_query_aggregates(spark, database, table, "COUNT(*) AS row_count")[0])


def _query_aggregates(
    spark: SparkSession, database: Database, table: str, agg_exprs: str
) -> Row:
    query = f"(SELECT {agg_exprs} FROM {table}) figures"
    return spark.read.jdbc(
        database.url, query, properties=dict(database.properties)
    ).first()
