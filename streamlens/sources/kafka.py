"""Read live Kafka topics with the topic dump schema. Requires Spark's Kafka connector on the classpath."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_millis

StartingOffsets = Literal["earliest", "latest"]


def build_reader_options(
    servers: str,
    topic: str,
    start: StartingOffsets = "earliest",
    committed: bool = True,
) -> dict[str, str]:
    """Build the Kafka connector options. Jobs start at the earliest offsets, measurements usually at the latest."""
    if start not in ("earliest", "latest"):
        raise ValueError(
            f"a topic is read from 'earliest' or 'latest', not from {start!r}"
        )
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": start,
        "kafka.isolation.level": "read_committed" if committed else "read_uncommitted",
    }


def to_topic_dump(records_df: DataFrame, run_id: int) -> DataFrame:
    """Convert Kafka connector rows to the ``output_log`` schema, a superset of the ``input_log`` schema.

    The broker has already applied the isolation level, so ``txn_id`` and ``marker`` are always null.
    """
    return records_df.select(
        lit(run_id).cast("long").alias("run_id"),
        col("partition").alias("part_no"),
        col("offset").alias("log_offset"),
        unix_millis("timestamp").alias("append_ms"),
        col("value").cast("string").alias("payload"),
        lit(None).cast("long").alias("txn_id"),
        lit(None).cast("string").alias("marker"),
    )


def stream_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    run_id: int,
    *,
    start: StartingOffsets = "earliest",
    committed: bool = True,
) -> DataFrame:
    """Read one run's topic as a stream that is compatible with all topic dump operators."""
    records_df = (
        spark.readStream.format("kafka")
        .options(**build_reader_options(servers, topic, start, committed))
        .load()
    )
    return to_topic_dump(records_df, run_id)
