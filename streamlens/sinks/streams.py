"""Streaming sinks, from the strongest delivery guarantee to none. Each returns a writer that is ready to start."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from streamlens.operators.rows import create_empty_df
from streamlens.sinks.tables import KeyedTable
from streamlens.storage import cached

BatchHandler = Callable[[DataFrame, int], None]

DISCARDED = "discarded"
"""The observation name under which ``noop_sink`` reports its ``rows`` metric in the query progress."""


def exactly_once_sink(stream: DataFrame, path: str) -> DataStreamWriter:
    """Write Parquet files with a commit log, so that Spark readers of ``path`` see each row exactly once."""
    return (
        stream.writeStream.format("parquet").outputMode("append").option("path", path)
    )


def upsert_sink(
    aggregates: DataFrame, table: KeyedTable, delete_if: Column | None = None
) -> DataStreamWriter:
    """Keep ``table`` in sync with a streaming aggregation by upserting only the rows each micro-batch changes."""

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        if not table.upsert(updates, batch_id, delete_if=delete_if):
            # The batch is already committed to the table, but must still be consumed to update the aggregation state.
            updates.write.format("noop").mode("append").save()

    return aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)


def foreach_batch_sink(
    stream: DataFrame, handler: BatchHandler, mode: str = "append"
) -> DataStreamWriter:
    """Cache each micro-batch and pass it with its batch ID to ``handler``, which can reuse it without recomputation."""
    # A stateful query passes its batches in a cloned session with adaptive execution disabled. A union runs in the
    # session of its left DataFrame, so starting from an empty one restores skew join handling for the handler.
    empty_df = create_empty_df(stream.sparkSession, stream.schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            batch.count()
            handler(empty_df.union(batch), batch_id)

    return stream.writeStream.outputMode(mode).foreachBatch(process_batch)


def kafka_sink(
    stream: DataFrame, bootstrap_servers: str, topic: str
) -> DataStreamWriter:
    """Write each ``payload`` as an unkeyed Kafka record, at least once. Requires Spark's Kafka connector."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    return (
        stream.select(col("payload").alias("value"))
        .writeStream.format("kafka")
        .options(**options)
    )


def noop_sink(stream: DataFrame) -> DataStreamWriter:
    """Compute and discard every row, to benchmark a pipeline without the cost of writing its output."""
    return stream.observe(DISCARDED, count("*").alias("rows")).writeStream.format(
        "noop"
    )
