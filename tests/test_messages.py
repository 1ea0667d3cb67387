"""Tests for routing, stateful processing and sketches over keyed messages."""

import random
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from streamlens.jobs.messages.keys import (
    active_keys_approx,
    hot_keys_approx,
    route_by_key,
    stage_load_balance,
)
from streamlens.jobs.messages.state import (
    keyed_stateful_map,
    replay_stable_enrich,
    slot_stateful_map,
    state_footprint,
)
from streamlens.jobs.messages.windows import watermark_late_data
from streamlens.operators.keyed import apply_stateful_map
from streamlens.session import BLOCK_WIDTH_CONF, ROWS_PER_COMMIT_CONF
from streamlens.sources.tables import SCHEMAS
from streamlens.streaming.keyed_state import StatefulMap
from tests.awkward import STATE_REWRITE_SEQ
from tests.support import config, create_df, rows


def make_messages_with_keys(keys):
    return [(seq, seq, key, 0, seq) for seq, key in enumerate(keys)]


@pytest.mark.parametrize(("probability", "writes"), [(0, [1, 1, 1]), (1, [2, 3, 4])])
def test_first_message_per_key_can_both_write_and_rewrite_state(
    spark, probability, writes
):
    mapped_df = apply_stateful_map(
        create_df(spark, SCHEMAS["messages"], make_messages_with_keys([7, 7, 7])),
        1000,
        probability,
    )
    assert rows(mapped_df, "n_seen", "n_writes") == list(enumerate(writes, start=1))


def test_stateful_map_counts_every_duplicate_message(spark):
    duplicates = [(STATE_REWRITE_SEQ, 5, 7, 0, 5)] * 40
    messages_df = create_df(
        spark,
        SCHEMAS["messages"],
        make_messages_with_keys([7, 8] * 6) + duplicates + [(0, 5, 7, 0, 5)] * 2,
    )
    counts = rows(
        apply_stateful_map(messages_df, 1000, 0.0001).filter("msg_key = 7"),
        "n_seen",
        "n_writes",
    )
    assert counts == list(enumerate([1] * 5 + list(range(2, 42)) + [41] * 3, start=1))


def test_stateful_map_resumes_backlog_from_failed_step(
    spark, configure, monkeypatch, data, out
):
    configure({ROWS_PER_COMMIT_CONF: 4})
    data.add("messages", make_messages_with_keys([7, 8] * 6)[::-1])
    original_map_range = StatefulMap._map_range
    steps = []

    def fail_once_on_second_range(self, messages, step):
        steps.append(step)
        if steps == [0, 1]:
            raise OSError("planned death")
        original_map_range(self, messages, step)

    monkeypatch.setattr(StatefulMap, "_map_range", fail_once_on_second_range)
    with pytest.raises(StreamingQueryException, match="planned death"):
        keyed_stateful_map(spark, data.path, out)
    mapped_df = keyed_stateful_map(spark, data.path, out)
    assert rows(mapped_df, "seq", "n_seen") == [
        (seq, seq // 2 + 1) for seq in range(12)
    ]
    assert steps == [0, 1, 1, 2]


def test_watermark_counts_every_message_as_on_time_or_late(spark, configure, data):
    configure({"spark.sql.shuffle.partitions": 2})
    event_and_arrival_times = [
        (1500, 0),
        (3500, 10),
        (1600, 30_000),
        (2100, 30_000),
        (3600, 30_001),
    ]
    data.add(
        "messages",
        [
            (seq, event_ms, 0, 0, arrival_ms)
            for seq, (event_ms, arrival_ms) in enumerate(event_and_arrival_times)
        ],
    )
    assert rows(watermark_late_data(spark, data.path)) == [
        (0, 1000, 1, 1500, 0, 1, True),
        (0, 2000, 0, None, None, 1, True),
        (0, 3000, 2, 3600, 4, 0, False),
    ]


def test_state_footprint_handles_keyspace_exceeding_64_bits(spark, data):
    data.add(
        "experiment_runs",
        [(1, 1, 1, 0, config(state_bytes=2**62, parallelism=4, keys_per_part=2**62))],
    )
    data.add("input_log", [(1, 0, 0, 0, "0 5"), (1, 0, 1, 0, "0 -5")])
    assert rows(state_footprint(spark, data.path)) == [
        (1, 0, 1, 1, None),
        (1, 3, 1, 1, None),
    ]


def test_slot_state_is_isolated_per_subtask_and_messages_pass_through(spark, data, out):
    messages = [(0, 0, -1, 0, 10), (1, 0, 999, 1, 20), (2, 0, 1999, 0, 5)]
    for batch in (messages[:2], messages[2:]):
        data.add("messages", batch)
        slots_df = slot_stateful_map(spark, data.path, out, rewrite_probability=1)
    assert rows(slots_df) == [(0, 999, 2, 3, 10), (1, 999, 1, 2, 20)]
    assert rows(spark.read.parquet(f"{out}/output")) == messages


def test_state_footprint_with_large_and_small_state_budgets(spark, data):
    state_bytes_by_run = {1: 1_000_000, 2: 1500}
    runs = [
        (run_id, 1, 1, 0, config(state_bytes=size, parallelism=2))
        for run_id, size in state_bytes_by_run.items()
    ]
    data.add("experiment_runs", runs)
    data.add(
        "input_log",
        [
            (run_id, 0, seq, 0, f"0 {seq}")
            for run_id in state_bytes_by_run
            for seq in (0, 2000)
        ],
    )
    assert rows(state_footprint(spark, data.path)) == [
        (1, 0, 1, 1000, 500),
        (2, 0, 1, 1, None),
    ]


def test_enriched_values_are_pseudorandom_and_stable_on_replay(spark, data, out):
    started_ms = int(time.time() * 1000)
    data.add("messages", make_messages_with_keys(range(2000)))
    initial_rows = rows(replay_stable_enrich(spark, data.path, out))
    data.add("messages", make_messages_with_keys([0]))
    enriched_df = replay_stable_enrich(spark, data.path, out)

    assert len(rows(enriched_df)) == 2001 and set(initial_rows) < set(rows(enriched_df))
    random_values = [value for _, value in set(rows(enriched_df, "seq", "random_no"))]
    assert len(random_values) == len(set(random_values)) == 2000
    assert 900 < sum(value < 0 for value in random_values) < 1100
    for now_ms, now_s in set(rows(enriched_df, "now_ms", "now_s")):
        assert started_ms <= now_ms <= time.time() * 1000 and now_s == now_ms // 1000


def test_enrich_accepts_custom_derived_column_and_rejects_change_on_resume(
    spark, data, out
):
    data.add("messages", make_messages_with_keys([0]))
    enriched_df = replay_stable_enrich(
        spark, data.path, out, derive=lambda now: (-now).alias("negated")
    )
    assert [sum(pair) for pair in rows(enriched_df, "now_ms", "negated")] == [0]
    with pytest.raises(ValueError, match="negated.*cannot be resumed"):
        replay_stable_enrich(spark, data.path, out)


def test_routing_preserves_all_rows_and_distributes_keys_evenly(spark, data, out):
    messages = make_messages_with_keys([*range(-5000, 5000, 5), *[803] * 1000])
    data.add("messages", messages * 2)
    routed_df = route_by_key(spark, data.path, out)
    assert rows(routed_df.drop("target_no")) == sorted(
        message[:4] for message in messages * 2
    )
    keys_per_target = Counter(
        target for _, target in set(rows(routed_df, "msg_key", "target_no"))
    )
    assert keys_per_target.total() == 2001 and all(
        300 < keys_per_target[target] < 500 for target in range(5)
    )
    assert len(list(Path(out).glob("targets/version=0/target_no=*"))) == 5


def test_load_balance_counts_colliding_keys_once(spark, data):
    data.add("messages", make_messages_with_keys([1, 2, 2]))
    balance_df = stage_load_balance(
        spark, data.path, subtasks=1, keys_per_subtask=103183, depth=1
    )
    assert rows(balance_df) == [
        (0, 0, 3, 2, 2, 1.0),
        (1, 0, 3, 1, 116803 - 103183, 1.0),
    ]


def test_active_key_estimates_are_within_five_percent_and_ignore_duplicates(
    spark, configure, data
):
    configure({BLOCK_WIDTH_CONF: 2})
    keys_by_window = {
        -5000: range(3),
        0: range(60_000),
        5000: range(50_000, 90_000),
        25_000: range(1),
    }
    messages = [
        (0, 0, key, 0, start + 4999)
        for start, keys in keys_by_window.items()
        for key in [*keys, keys[0]]
    ]
    data.add("messages", messages)
    estimates = rows(active_keys_approx(spark, data.path))
    seen_keys = set()
    for (start, keys), row in zip(keys_by_window.items(), estimates, strict=True):
        seen_keys.update(keys)
        assert row == (
            start,
            len(keys) + 1,
            pytest.approx(len(keys), rel=0.05),
            pytest.approx(len(seen_keys), rel=0.05),
        )

    data.add("messages", messages[::-3])
    assert [row[2:] for row in rows(active_keys_approx(spark, data.path))] == [
        row[2:] for row in estimates
    ]


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, data, out
):
    counts = {803: 40_000, -1: 1200, -2: 599} | dict.fromkeys(range(1000, 79_201), 1)
    keys = list(Counter(counts).elements())
    random.Random(3).shuffle(keys)
    for batch in (keys[:50_000], keys[50_000:]):
        data.add("messages", make_messages_with_keys(batch))
        hot_keys_df = hot_keys_approx(spark, data.path, out)
    assert rows(hot_keys_df) == [
        (key, pytest.approx(counts[key], abs=120), 120_000) for key in (-1, 803)
    ]
