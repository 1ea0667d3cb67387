"""Jobs for sliding-window aggregation and for analysing late and out-of-order messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from streamlens.functions.keys import window_output_key
from streamlens.operators.disorder import (
    profile_out_of_order_messages,
    aggregate_panes_per_period,
    simulate_watermark_drops,
)
from streamlens.operators.windows import (
    PANE_KEY,
    Clock,
    SlidingWindow,
    clock_time,
    get_latest_per_pane,
    get_latest_per_window,
    get_sliding_window_latest,
)
from streamlens.sinks.folder import JobFolder
from streamlens.sinks.streams import upsert_sink
from streamlens.sources.tables import read_table, stream_table
from streamlens.streaming.ranges import time_ordered_sink
from streamlens.streaming.runner import run_queries, run_to_table, start
from streamlens.streaming.watermarks import (
    get_latest_with_watermark,
    with_dropped_counts,
)


def keyed_sliding_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = 1000,
    slide_ms: int = 100,
    keyspace: int = 400_000,
) -> DataFrame:
    """Return the latest message per key in each sliding event-time window, along with its output key."""
    messages = read_table(spark, data_dir, "messages")
    windows = get_sliding_window_latest(
        messages, ["msg_key"], SlidingWindow(size_ms, slide_ms)
    )
    return windows.withColumn("out_key", window_output_key("msg_key", "n", keyspace))


def global_sliding_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = 1000,
    slide_ms: int = 100,
    keyspace: int = 400_000,
) -> DataFrame:
    """Return the latest message across all keys in each sliding event-time window."""
    messages = read_table(spark, data_dir, "messages")
    windows = get_sliding_window_latest(
        messages, [], SlidingWindow(size_ms, slide_ms), "msg_key"
    )
    return windows.withColumn("out_key", window_output_key("msg_key", "n", keyspace))


def ingestion_time_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    clock: Clock = "ingestion",
    size_ms: int = 1000,
    slide_ms: int = 100,
) -> DataFrame:
    """Stream messages and keep the latest across all keys in each sliding window, using ingestion time by default.

    ``clock`` determines window assignment; event time determines which message is the latest in a window.
    """
    window_spec = SlidingWindow(size_ms, slide_ms)
    folder = JobFolder.resumable(
        spark, out_dir, "ingestion_time_windows", clock=clock, windows=window_spec
    )
    messages = stream_table(spark, data_dir, "messages")
    panes = get_latest_per_pane(
        messages, [], clock_time(clock, "arrival_ms"), window_spec, "msg_key"
    )
    panes_table = run_to_table(folder, "open_windows", panes, PANE_KEY)
    return get_latest_per_window(panes_table.read(), [], window_spec, clock)


def watermark_late_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    delay_ms: int = 1,
    size_ms: int = 1000,
    slide_ms: int = 1000,
    batch_ms: int = 30_000,
) -> DataFrame:
    """Stream the latest message per source subtask and window under Spark's watermark, counting dropped messages.

    Stored messages are replayed in micro-batches that each span ``batch_ms`` of arrival time. Once the watermark
    passes a window, it is marked ``closed`` and evicted from state. ``n`` counts the messages aggregated into the
    window, and ``dropped`` counts those that arrived too late.
    """
    window_spec = SlidingWindow(size_ms, slide_ms)
    key_cols = ["subtask", "window_start_ms"]
    parameters = {"windows": window_spec, "delay_ms": delay_ms, "batch_ms": batch_ms}
    folder = JobFolder.resumable(spark, out_dir, "watermark_late_data", **parameters)
    messages = stream_table(spark, data_dir, "messages", whole_backlog=True)
    arrivals = folder.versioned("arrivals")
    windows_table = folder.keyed_table(
        "windows",
        "subtask int, window_start_ms long, n long, input_ts long, seq long",
        key_cols,
    )

    def replay_batch(batch_df: DataFrame, step: int) -> None:
        arrivals.write(batch_df, step)
        arrivals_stream = spark.readStream.schema(messages.schema).parquet(
            arrivals.pattern()
        )
        windows = get_latest_with_watermark(
            arrivals_stream, ["subtask"], "input_ts", window_spec, delay_ms
        )
        start(folder, "windows", upsert_sink(windows, windows_table)).awaitTermination()

    run_queries(
        folder,
        arrivals=time_ordered_sink(
            messages, folder, "arrival_ms", replay_batch, span_ms=batch_ms
        ),
    )
    return with_dropped_counts(
        windows_table.read(),
        arrivals.read(messages.schema),
        ["subtask"],
        window_spec,
        delay_ms,
    )


def watermark_late_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    delay_ms: int = 1,
    period_ms: int = 200,
    size_ms: int = 1000,
    slide_ms: int = 100,
) -> DataFrame:
    """Report accepted and dropped messages per sliding window under a watermark that advances every ``period_ms``.

    The watermark is simulated from the recorded arrival times, so the result does not depend on
    micro-batch boundaries.
    """
    window_spec = SlidingWindow(size_ms, slide_ms)
    folder = JobFolder.resumable(
        spark,
        out_dir,
        "watermark_late_windows",
        period_ms=period_ms,
        windows=window_spec,
    )
    panes = aggregate_panes_per_period(
        stream_table(spark, data_dir, "messages"), window_spec, period_ms
    )
    panes_table = run_to_table(folder, "panes", panes, [*PANE_KEY, "period"])
    return simulate_watermark_drops(panes_table.read(), window_spec, delay_ms)


def input_disorder_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    delays_ms: Sequence[int] = (1, 10, 100, 1000, 5000),
) -> DataFrame:
    """Count how many of each source's messages would be late under each candidate watermark delay."""
    return profile_out_of_order_messages(
        read_table(spark, data_dir, "messages"), delays_ms
    )
