"""Jobs that generate the load specified by each run's configuration."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    every,
    isnotnull,
    lit,
    when,
)

from streamlens.functions.numbers import to_decimal
from streamlens.functions.offsets import bitmap_bit_mask, bitmap_word_index
from streamlens.plans.configured import (
    generate_map_output,
    generate_window_output,
    select_graph_only_runs,
)
from streamlens.plans.feed import FEED_SCHEMA, summarise_feed_by_second, feed_topics
from streamlens.sinks.folder import JobFolder
from streamlens.sources.generators import generate_messages
from streamlens.sources.tables import read_table


def sequence_source(
    spark: SparkSession, data_dir: str, *, seconds: int = 150
) -> DataFrame:
    """Generate timestamped, keyed messages for graph-only runs, which use no topics."""
    messages = generate_messages(
        select_graph_only_runs(read_table(spark, data_dir, "experiment_runs")), seconds
    )
    return messages.select("run_id", "seq", "subtask", "input_ts", "msg_key")


def generated_load_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seconds: int = 150,
) -> DataFrame:
    """Generate messages for each graph-only map run, apply its stages and aggregate totals per subtask.

    With no source or sink I/O, this measures the processing cost of the job itself. Throughput in records per
    second is written to ``speed``. A total is null if it, or any key it covers, overflows 64 bits.
    """
    folder = JobFolder(spark, out_dir, "generated_load")
    messages = generate_map_output(
        read_table(spark, data_dir, "experiment_runs"), seconds
    )
    # Pack keys into bitmaps so that up to 64 distinct keys are shuffled as one row.
    per_bitmap = messages.groupBy(
        "run_id", "subtask", bitmap_word_index("msg_key")
    ).agg(
        count("*").alias("n"),
        bit_or(bitmap_bit_mask("msg_key")).alias("keys"),
        F.sum(to_decimal("msg_key", 19)).alias("sum"),
    )
    no_key_overflow = every(isnotnull("keys"))
    per_subtask = per_bitmap.groupBy("run_id", "subtask").agg(
        F.sum("n").alias("n"),
        when(no_key_overflow, F.sum(bit_count("keys"))).alias("distinct_keys"),
        when(no_key_overflow, F.sum("sum").try_cast("long")).alias("key_sum"),
    )
    start_time = time.monotonic()
    totals = folder.publish("totals", per_subtask)
    elapsed = time.monotonic() - start_time
    throughput = totals.agg(
        coalesce(F.sum("n"), lit(0)).alias("records"), lit(elapsed).alias("seconds")
    )
    folder.publish(
        "speed", throughput.withColumn("records_per_second", col("records") / elapsed)
    )
    return totals


def generated_window_job(
    spark: SparkSession, data_dir: str, *, seconds: int = 150
) -> DataFrame:
    """Generate messages for each graph-only window run and summarise the output of its window stage.

    ``results`` is the number of windows emitted, ``merges`` the number of reduce operations, and ``fullest`` the
    largest message count in a window. ``key_sum`` is a checksum: the sum of the emitted messages' keys.
    """
    windows = generate_window_output(
        read_table(spark, data_dir, "experiment_runs"), seconds
    )
    return windows.groupBy("run_id").agg(
        count("*").alias("results"),
        F.sum(col("n") - 1).alias("merges"),
        F.max("n").alias("fullest"),
        F.sum("msg_key").alias("key_sum"),
    )


def producer_feed_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    producers: int = 4,
    seconds: int = 150,
    step_seconds: int = 75,
) -> DataFrame:
    """Write each run's input topic at its target rate, and summarise the records per producer and second.

    The ``feed`` log has the input topic schema and can be read as a stream. Rerunning with the
    same ``out_dir`` resumes each run's feed from where it stopped.
    """
    feed_log = JobFolder.resumable(
        spark, out_dir, "producer_feed", producers=producers
    ).versioned("feed")
    runs = read_table(spark, data_dir, "experiment_runs")
    feed_topics(
        runs, feed_log, producers=producers, seconds=seconds, step_seconds=step_seconds
    )
    return summarise_feed_by_second(feed_log.read(FEED_SCHEMA))
