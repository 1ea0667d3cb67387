"""Jobs that check delivery to the output topic for message loss, duplicates and delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from streamlens.operators.delivery import (
    union_message_observations,
    summarise_deliveries,
    backlog,
    reconcile_deliveries,
    get_first_observations,
    find_duplicate_bursts,
    find_auditable_runs,
    filter_non_transactional_outputs,
)
from streamlens.operators.topics import MESSAGE_KEY
from streamlens.sinks.folder import JobFolder
from streamlens.sources.tables import read_table, stream_table
from streamlens.storage import materialise
from streamlens.streaming.runner import run_queries
from streamlens.streaming.stalls import StallDetector
from streamlens.streaming.unique import key_dedup_sink


def delivery_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile each run's input with its committed output to count lost, duplicated and unexpected messages.

    The affected messages are written to ``faults`` for inspection.
    """
    input_log = read_table(spark, data_dir, "input_log")
    output_log = read_table(spark, data_dir, "output_log")
    runs = materialise(find_auditable_runs(input_log, output_log))
    reconciled = materialise(reconcile_deliveries(input_log, output_log, runs))
    JobFolder(spark, out_dir, "delivery_audit").publish(
        "faults", reconciled.filter(isnotnull("seq"))
    )
    return summarise_deliveries(reconciled, runs)


def replay_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges in the output topic that duplicate earlier output after a rollback or retry."""
    return find_duplicate_bursts(read_table(spark, data_dir, "output_log"))


def backlog_over_time(
    spark: SparkSession, data_dir: str, *, tick_ms: int = 1000
) -> DataFrame:
    """Count in-flight messages at every tick, showing how the backlog builds up and drains after a failure."""
    observations = union_message_observations(
        read_table(spark, data_dir, "input_log"),
        read_table(spark, data_dir, "output_log"),
    )
    return backlog(get_first_observations(observations), tick_ms)


def dedupe_output_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once output stream by message key, regardless of how far apart duplicates arrive."""
    folder = JobFolder.resumable(spark, out_dir, "dedupe_output")
    outputs = filter_non_transactional_outputs(
        stream_table(spark, data_dir, "output_log")
    )
    deduplicated_table = folder.versioned("messages")
    run_queries(
        folder, messages=key_dedup_sink(outputs, MESSAGE_KEY, deduplicated_table)
    )
    return deduplicated_table.read(outputs.schema)


def output_stalls_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stall_ms: int = 3000
) -> DataFrame:
    """Stream the output topic and maintain a table of stalls, where a partition has no output for at least ``stall_ms``."""
    folder = JobFolder.resumable(spark, out_dir, "output_stalls", stall_ms=stall_ms)
    detector = StallDetector(folder, stall_ms)
    run_queries(
        folder, stalls=detector.writer(stream_table(spark, data_dir, "output_log"))
    )
    return detector.stalls()
