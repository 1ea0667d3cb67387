"""Tests for sliding windows and watermarks."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from streamlens.jobs.messages.windows import (
    ingestion_time_windows,
    input_disorder_profile,
    keyed_sliding_latest,
    watermark_late_data,
    watermark_late_windows,
)
from streamlens.operators.windows import (
    SlidingWindow,
    clock_time,
    latest_per_key,
    get_latest_per_pane,
    get_latest_per_window,
)
from streamlens.plans.configured import plan_replays, replay_runs
from streamlens.sources.tables import SCHEMAS, read_table
from tests.support import config, create_df, rows


@pytest.mark.parametrize("clock", ["event", "ingestion"])
@pytest.mark.parametrize(("size", "slide"), [(10, 10), (25, 10), (4, 10), (1100, 2)])
def test_sliding_windows_match_brute_force(spark, clock, size, slide):
    rng = random.Random(size)
    timestamps = [*range(-30, 30), *range(5100, 5140)]
    messages = [
        (seq % 9, rng.choice(timestamps), seq % 2, 0, rng.choice(timestamps))
        for seq in range(60)
    ]
    messages_by_window = defaultdict(list)
    for seq, event_ms, key, _, arrival_ms in messages:
        time_ms = event_ms if clock == "event" else arrival_ms
        for start in range(time_ms // slide * slide, time_ms - size, -slide):
            messages_by_window[key, start].append((event_ms, seq))

    sliding_window = SlidingWindow(size, slide)
    messages_df = create_df(spark, SCHEMAS["messages"], messages)
    panes_df = get_latest_per_pane(
        messages_df, ["msg_key"], clock_time(clock, "arrival_ms"), sliding_window
    )
    expected = sorted(
        (*window_key, len(entries), *max(entries))
        for window_key, entries in messages_by_window.items()
    )
    assert (
        rows(get_latest_per_window(panes_df, ["msg_key"], sliding_window, clock))
        == expected
    )


def test_rejects_invalid_window_parameters():
    with pytest.raises(ValueError, match="positive"):
        SlidingWindow(1000, 0)
    with pytest.raises(ValueError, match="clock"):
        clock_time("wall", "arrival_ms")


def test_latest_per_key_breaks_event_time_ties_by_highest_sequence_number(spark):
    messages_df = create_df(
        spark, "input_ts long, seq long", [(5, 1), (9, 2), (9, 3), (7, 4)]
    )
    assert rows(latest_per_key(messages_df, [])) == [(9, 3, 4)]


def test_key_changes_only_when_window_has_multiple_messages(spark, data):
    data.add("messages", [(0, 100, 803, 0, 0), (1, 600, 803, 0, 0)])
    windows_df = keyed_sliding_latest(spark, data.path, slide_ms=500, keyspace=1000)
    assert rows(windows_df, "window_start_ms", "input_ts", "out_key") == [
        (-500, 100, 803),
        (0, 600, 752),
        (500, 600, 803),
    ]


@pytest.mark.parametrize(
    ("clock", "expected"),
    [("ingestion", [(5000, 2, 1)]), ("event", [(0, 1, 2), (1000, 1, 1)])],
)
def test_clock_assigns_window_and_event_time_selects_latest_message(
    spark, data, out, clock, expected
):
    data.add("messages", [(1, 1500, 0, 0, 5100), (2, 200, 0, 0, 5900)])
    windows_df = ingestion_time_windows(
        spark, data.path, out, clock=clock, slide_ms=1000
    )
    assert rows(windows_df, "window_start_ms", "n", "seq") == expected


def test_processing_time_assigns_micro_batch_to_same_windows(spark, data, out):
    data.add("messages", [(1, 1500, 0, 0, 5100), (2, 200, 0, 0, 99_000)])
    windows_df = ingestion_time_windows(spark, data.path, out, clock="processing")
    assert rows(windows_df, "n", "seq") == [(2, 1)] * 10


def test_watermark_drops_late_messages_across_restarts(spark, data, out):
    for batch in ([100, 900, 2500], [500, 2100], [9000]):
        data.add("messages", [(0, event_ms, 0, 0, 0) for event_ms in batch])
        windows_df = watermark_late_data(spark, data.path, out)
    assert rows(windows_df, "window_start_ms", "n", "input_ts") == [
        (0, 2, 900),
        (2000, 2, 2500),
        (9000, 1, 9000),
    ]
    assert rows(windows_df, "window_start_ms", "dropped", "closed") == [
        (0, 1, True),
        (2000, 0, True),
        (9000, 0, False),
    ]


def test_late_message_is_dropped_only_from_closed_windows(spark, data, out):
    data.add("messages", [(1, 1000, 0, 0, 0), (2, 600, 0, 0, 199), (3, 700, 0, 0, 200)])
    assert rows(watermark_late_windows(spark, data.path, out, slide_ms=500)) == [
        (0, 1, 1, 600, 2, True),
        (500, 3, 0, 1000, 1, False),
        (1000, 1, 0, 1000, 1, False),
    ]


def test_lateness_ignores_messages_with_same_arrival_time(spark, data):
    data.add("messages", [(0, 500, 0, 0, 1), (1, 0, 0, 1, 1), (2, 400, 0, 1, 2)])
    profile_df = input_disorder_profile(spark, data.path, delays_ms=[99, 100])
    assert rows(profile_df) == [
        (0, 99, 1, 0, 0),
        (0, 100, 1, 0, 0),
        (1, 99, 2, 1, 100),
        (1, 100, 2, 0, 100),
    ]


@pytest.mark.parametrize("clock", ["event", "ingestion"])
def test_replayed_windows_are_distributed_across_tasks_without_skew(spark, data, clock):
    data.add(
        "experiment_runs", [(1, 1, 1, 0, config(operator_name="window", clock=clock))]
    )
    data.add("input_log", [(1, 0, seq, 5000, f"5000 {seq}") for seq in range(1000)])
    runs_df, input_log_df = (
        read_table(spark, data.path, name) for name in ("experiment_runs", "input_log")
    )
    windows_df = replay_runs(input_log_df, plan_replays(runs_df)).withColumn(
        "task", spark_partition_id()
    )
    rows_per_task = Counter(rows(windows_df, "task"))
    assert rows_per_task.total() == 10_000 and max(rows_per_task.values()) < 2500
