"""Run a function on each micro-batch of a stream, with exactly-once writes to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.scratch import discarding_intermediates
from tallyhouse.sources.warehouse import TableMetadata, Table, Warehouse

_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_LAST_BATCH_KEY = "last_batch"


@dataclass(frozen=True)
class MicroBatch:
    """The rows of a micro-batch, with an ID that is stable when the batch is replayed after a restart."""

    rows: DataFrame
    id: str

    @property
    def receipt(self) -> TableMetadata:
        """Table metadata to publish with this batch's write, marking the batch as committed."""
        return {_LAST_BATCH_KEY: self.id}

    def is_in(self, table: Table) -> bool:
        """Return whether a previous attempt already committed this batch to ``table``."""
        return table.notes.get(_LAST_BATCH_KEY) == self.id


def consume(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[MicroBatch], None],
    every: str | None,
) -> StreamingQuery:
    """Start the streaming job ``name``, resuming from its checkpoint in the warehouse.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without an interval, the query
    processes all available data and stops.
    """
    spark_context = stream.sparkSession.sparkContext

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with discarding_intermediates(warehouse.spark):
            process_batch(
                MicroBatch(
                    batch_df,
                    f"{spark_context.getLocalProperty(_QUERY_ID_PROPERTY)}/{batch_id}",
                )
            )

    writer = stream.writeStream.foreachBatch(on_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.folder}/checkpoints/{name}"
    ).start()
