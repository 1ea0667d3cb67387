"""Measure out-of-order arrival in a stream and simulate how a watermark would handle late data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from streamlens.functions.numbers import floor_div, to_column
from streamlens.operators.joins import null_safe_join
from streamlens.operators.ordered import RunningAggregate, with_running_aggregates
from streamlens.operators.windows import (
    SlidingWindow,
    get_latest_per_pane,
    roll_up_panes,
)
from streamlens.storage import materialise


def with_max_event_time(
    df: DataFrame, arrival_col: str, event_time_col: str
) -> DataFrame:
    """Add ``frontier_ts``: the maximum event time of all rows that arrived strictly earlier, or null if none did."""
    max_per_arrival = df.groupBy(arrival_col).agg(F.max(event_time_col).alias("newest"))
    running_max = {
        "frontier_ts": RunningAggregate(F.max, col("newest"), inclusive=False)
    }
    max_event_times = with_running_aggregates(
        max_per_arrival, [], [arrival_col], running_max
    ).drop("newest")
    return null_safe_join(df, materialise(max_event_times), [arrival_col])


def profile_out_of_order_messages(
    messages: DataFrame, delays_ms: Sequence[int]
) -> DataFrame:
    """Count late messages per source subtask and candidate watermark delay.

    A message is late if it lags the maximum event time seen so far by more than the delay.
    """
    lateness = greatest(col("frontier_ts") - col("input_ts"), lit(0))
    late_counts = (
        struct(lit(delay).alias("delay_ms"), count_if(lateness > delay).alias("late"))
        for delay in delays_ms
    )
    per_subtask = (
        with_max_event_time(messages, "arrival_ms", "input_ts")
        .groupBy("subtask")
        .agg(
            count("*").alias("n"),
            F.max(lateness).alias("max_lateness"),
            array(*late_counts).alias("delays"),
        )
    )
    profile = per_subtask.select("subtask", "n", "max_lateness", inline("delays"))
    return profile.select("subtask", "delay_ms", "n", "late", "max_lateness")


def aggregate_panes_per_period(
    messages: DataFrame, window: SlidingWindow, period_ms: int
) -> DataFrame:
    """Aggregate messages by event-time pane and the watermark ``period`` in which they arrived.

    Supports batch and streaming DataFrames.
    """
    with_period = messages.withColumn("period", floor_div("arrival_ms", period_ms))
    return get_latest_per_pane(with_period, ["period"], "input_ts", window)


def simulate_watermark_drops(
    panes: DataFrame, window: SlidingWindow, delay_ms: int
) -> DataFrame:
    """Count the messages each window keeps and drops when the watermark advances once per period.

    A window is ``closed`` once the watermark reaches its last millisecond. A late message is dropped
    from its closed windows only, and still counts in those that are open.
    """
    window_last_ms = (
        col("window_no") * to_column(window.slide_ms) + to_column(window.size_ms) - 1
    )
    is_late = (window_last_ms <= col("frontier_ts") - delay_ms).eqNullSafe(True)
    window_totals = roll_up_panes(
        with_max_event_time(panes, "period", "latest.input_ts"),
        [],
        [
            F.sum(when(is_late, 0).otherwise(col("n"))).alias("kept"),
            F.sum(when(is_late, col("n")).otherwise(0)).alias("dropped"),
            F.max(when(~is_late, col("latest"))).alias("latest"),
        ],
    )
    final_watermark = panes.agg(F.max("latest.input_ts") - delay_ms).scalar()
    is_closed = (window_last_ms <= final_watermark).alias("closed")
    return window_totals.select(
        window.start_ms(), "kept", "dropped", "latest.*", is_closed
    )
