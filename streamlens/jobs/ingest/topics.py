"""Decode and encode topic payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from streamlens.functions.payloads import format_output
from streamlens.operators.topics import (
    OFFSET_KEY,
    decode_input,
    decode_output,
    unreadable,
)
from streamlens.sinks.folder import JobFolder
from streamlens.sources.tables import read_table


def decode_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    keyspace: int = 1000,
    strict: bool = False
) -> DataFrame:
    """Decode the input topic into typed, keyed messages and quarantine malformed rows.

    Both are written to ``decoded`` in one pass, in the ``table=messages`` and ``table=quarantine`` partitions, and
    returned with a ``valid`` flag. With ``strict``, a malformed row fails the job and nothing is committed.
    """
    decoded = (
        decode_input(read_table(spark, data_dir, "input_log"), keyspace, strict=strict)
        .drop("append_ms")
        .distinct()
    )
    routed = decoded.withColumn(
        "table", when(col("valid"), "messages").otherwise("quarantine")
    )
    return (
        JobFolder(spark, out_dir, "decode_messages")
        .publish("decoded", routed, by=["table"])
        .drop("table")
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every message as the JSON payload that a job writes to its output topic."""
    payload = format_output("input_ts", "seq", "msg_key").alias("payload")
    return read_table(spark, data_dir, "messages").select(
        "subtask", "arrival_ms", payload
    )


def ingest_output_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a dump of the output topic into the ``records`` table, with each record's append latency.

    Rows are merged on ``OFFSET_KEY``, so loading overlapping dumps into the same ``out_dir`` is idempotent.
    Records with a malformed payload get a null latency and are also written to ``quarantine``.
    """
    folder = JobFolder(spark, out_dir, "ingest_output_log")
    decoded = decode_output(read_table(spark, data_dir, "output_log"))
    folder.merge("quarantine", unreadable(decoded), OFFSET_KEY)
    records = decoded.select(
        *OFFSET_KEY, "input_ts", col("append_ms").alias("output_ts"), "latency_ms"
    )
    return folder.merge("records", records.distinct(), OFFSET_KEY)
