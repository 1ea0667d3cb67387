"""Watermarked window aggregations for unbounded streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, timestamp_millis, unix_millis

from streamlens.functions.numbers import Operand, to_column
from streamlens.operators.windows import (
    SlidingWindow,
    count_and_latest_aggregates,
    get_sliding_window_latest,
)


def get_latest_with_watermark(
    messages: DataFrame,
    keys: Sequence[str],
    time_ms: Operand,
    sliding_window: SlidingWindow,
    delay_ms: int,
    *extra_fields: str,
) -> DataFrame:
    """Return the latest message per key and sliding window, emitted once when the watermark closes the window.

    The watermark starts at the epoch and trails the maximum ``time_ms`` seen by ``delay_ms``. Closed windows are
    evicted, which keeps the state bounded, and late messages are dropped from those windows.
    """
    timestamped_df = messages.withColumn("_time", timestamp_millis(to_column(time_ms)))
    watermarked_df = timestamped_df.withWatermark("_time", f"{delay_ms} milliseconds")
    window = F.window(
        "_time",
        f"{sliding_window.size_ms} milliseconds",
        f"{sliding_window.slide_ms} milliseconds",
    )
    windowed_df = watermarked_df.groupBy(window, *keys).agg(
        *count_and_latest_aggregates(*extra_fields)
    )
    return windowed_df.select(
        *keys, unix_millis("window.start").alias("window_start_ms"), "n", "latest.*"
    )


def with_dropped_counts(
    emitted_df: DataFrame,
    messages: DataFrame,
    keys: Sequence[str],
    sliding_window: SlidingWindow,
    delay_ms: int,
) -> DataFrame:
    """Return each event-time window of ``messages`` with its emitted result, ``dropped`` count and ``closed`` flag."""
    join_keys = [*keys, "window_start_ms"]
    input_counts = get_sliding_window_latest(messages, keys, sliding_window).select(
        *join_keys, col("n").alias("offered")
    )
    watermark = messages.agg(greatest(F.max("input_ts") - delay_ms, lit(0))).scalar()
    is_closed = col("window_start_ms") + to_column(sliding_window.size_ms) <= watermark
    joined_df = input_counts.join(emitted_df, join_keys, "left").fillna(0, ["n"])
    return joined_df.withColumns(
        {"dropped": col("offered") - col("n"), "closed": is_closed}
    ).drop("offered")
