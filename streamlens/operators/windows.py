"""Pane-based sliding window aggregation.

A pane is the set of rows that belong to exactly the same windows. Rows are pre-aggregated into panes before being
exploded, so each row is shuffled once rather than ``size / slide`` times, hot keys are combined on the map side,
and a streaming query keeps one state entry per pane. Times remain integers, so any 64-bit timestamp is supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    greatest,
    inline,
    lead,
    least,
    pmod,
    sequence,
    struct,
    try_multiply,
    unix_millis,
)

from streamlens.functions.numbers import (
    Operand,
    floor_div,
    floor_to_multiple,
    to_column,
)
from streamlens.session import get_task_count

Clock = Literal["processing", "ingestion", "event"]

PANE_KEY = ("first_window", "last_window")
"""The columns that identify a pane: the numbers of the first and last windows that contain it."""

_WINDOWS_PER_BLOCK = 512


@dataclass(frozen=True)
class SlidingWindow:
    """Windows ``[start, start + size_ms)`` that start at every multiple of ``slide_ms``. Both fields may be columns."""

    size_ms: Operand = 1000
    slide_ms: Operand = 100

    def __post_init__(self) -> None:
        if any(
            isinstance(duration, int) and duration <= 0
            for duration in (self.size_ms, self.slide_ms)
        ):
            raise ValueError("window size and slide must be positive")

    def pane_of(self, time_ms: Operand) -> list[Column]:
        """Return the ``PANE_KEY`` columns for a row at ``time_ms``. Window number ``w`` starts at ``w * slide_ms``."""
        last_window = floor_div(time_ms, self.slide_ms)
        remaining_ms = (
            to_column(self.size_ms)
            - 1
            - pmod(to_column(time_ms), to_column(self.slide_ms))
        )
        return [
            (last_window - floor_div(remaining_ms, self.slide_ms)).alias(
                "first_window"
            ),
            last_window.alias("last_window"),
        ]

    def start_ms(self) -> Column:
        """Return the ``window_start_ms`` for ``window_no``. A 64-bit underflow yields null instead of failing the job."""
        return try_multiply("window_no", to_column(self.slide_ms)).alias(
            "window_start_ms"
        )


def clock_time(clock: Clock, ingestion_time_col: str) -> Column:
    """Return the time, in epoch milliseconds, used to assign a message to windows.

    In a streaming query, processing time is the micro-batch timestamp. It is checkpointed with the offsets, so a batch
    that is replayed after a failure is assigned to the same windows.
    """
    if clock == "processing":
        return unix_millis(current_timestamp())
    if clock == "ingestion":
        return col(ingestion_time_col)
    if clock == "event":
        return col("input_ts")
    raise ValueError(
        f"the clock is 'processing', 'ingestion' or 'event', not {clock!r}"
    )


def with_tumbling_window(df: DataFrame, timestamp_col: str, size_ms: int) -> DataFrame:
    """Add the ``window_start_ms`` of the tumbling window that contains ``timestamp_col``."""
    return df.withColumn(
        "window_start_ms", floor_to_multiple(unix_millis(timestamp_col), size_ms)
    )


def roll_up_panes(
    panes: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate panes into one row per key and non-empty window, identified by ``window_no``."""
    exploded = _partition_by_window_block(panes, keys).withColumn(
        "window_no", explode(sequence(*PANE_KEY))
    )
    return (
        exploded.groupBy("window_no", *keys, "_block").agg(*aggregates).drop("_block")
    )


def count_and_latest_aggregates(*extra_fields: str) -> list[Column]:
    """Return aggregates for the message count ``n`` and the ``latest`` message by creation time, then highest ``seq``."""
    return [
        count("*").alias("n"),
        F.max(struct("input_ts", "seq", *extra_fields)).alias("latest"),
    ]


def count_and_latest_merge_aggregates() -> list[Column]:
    """Return aggregates that merge partial results of ``count_and_latest_aggregates``."""
    return [F.sum("n").alias("n"), F.max("latest").alias("latest")]


def latest_per_key(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest message and the message count for each key. Supports batch and streaming input."""
    return (
        messages.groupBy(*keys)
        .agg(*count_and_latest_aggregates())
        .select(*keys, "latest.*", "n")
    )


def get_latest_per_pane(
    messages: DataFrame,
    keys: Sequence[str],
    time_ms: Operand,
    sliding_window: SlidingWindow,
    *extra_fields: str,
) -> DataFrame:
    """Return the message count and latest message per key and pane. Supports batch and streaming input."""
    return messages.groupBy(*sliding_window.pane_of(time_ms), *keys).agg(
        *count_and_latest_aggregates(*extra_fields)
    )


def get_latest_per_window(
    panes: DataFrame, keys: Sequence[str], sliding_window: SlidingWindow, clock: Clock
) -> DataFrame:
    """Roll up ``get_latest_per_pane`` output into the start, count ``n`` and latest message per key and non-empty window."""
    windows = (
        _sweep_latest(panes, keys)
        if clock == "event"
        else roll_up_panes(panes, keys, count_and_latest_merge_aggregates())
    )
    return windows.select(*keys, sliding_window.start_ms(), "n", "latest.*")


def get_sliding_window_latest(
    messages: DataFrame,
    keys: Sequence[str],
    sliding_window: SlidingWindow,
    *extra_fields: str,
) -> DataFrame:
    """Return the latest stored message per key and event-time window. With no keys, each window is aggregated globally."""
    panes = get_latest_per_pane(
        messages, keys, "input_ts", sliding_window, *extra_fields
    )
    return get_latest_per_window(panes, keys, sliding_window, "event")


def _partition_by_window_block(panes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition panes by key and block of consecutive windows, clipping each pane to its block.

    Later steps within a block need no further shuffle. Panes are exploded and sorted after this one, but adaptive
    query execution sees only their compressed size beforehand and would coalesce them into a few huge tasks, so the
    partition count is set explicitly.
    """
    first_window, last_window = (col(name) for name in PANE_KEY)
    blocks = sequence(
        floor_div(first_window, _WINDOWS_PER_BLOCK),
        floor_div(last_window, _WINDOWS_PER_BLOCK),
    )
    block_start = col("_block") * _WINDOWS_PER_BLOCK
    clipped_bounds = dict(
        zip(
            PANE_KEY,
            (
                greatest(first_window, block_start),
                least(last_window, block_start + (_WINDOWS_PER_BLOCK - 1)),
            ),
        )
    )
    block_panes = panes.filter(first_window <= last_window).withColumn(
        "_block", explode(blocks)
    )
    return block_panes.repartition(
        get_task_count(panes.sparkSession), *keys, "_block"
    ).withColumns(clipped_bounds)


def _sweep_latest(panes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count and latest message per event-time window using a sweep line.

    Equivalent to ``roll_up_panes`` with ``count_and_latest_merge_aggregates``, but the cost does not grow with window
    overlap. The result changes only where a pane enters or exits, and in event time the most recently entered pane holds
    the latest message. Running aggregates over those events therefore yield each range of windows with the same result.
    """

    def make_event(window_no: Column, count_delta: Column) -> Column:
        return struct(window_no.alias("window_no"), count_delta.alias("n"))

    enter_event = make_event(col("first_window"), col("n"))
    exit_event = make_event(col("last_window") + 1, -col("n"))
    events = _partition_by_window_block(panes, keys).select(
        *keys, "_block", "latest", inline(array(enter_event, exit_event))
    )
    window_spec = Window.partitionBy(*keys, "_block").orderBy("window_no")
    running_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_aggs = {
        "n": F.sum("n").over(running_frame),
        "latest": F.max("latest").over(running_frame),
    }
    ranges = events.withColumns(
        {**running_aggs, "_next": lead("window_no").over(window_spec)}
    )
    non_empty_ranges = ranges.filter((col("n") > 0) & (col("_next") > col("window_no")))
    return non_empty_ranges.withColumn(
        "window_no", explode(sequence("window_no", col("_next") - 1))
    )
