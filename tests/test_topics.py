"""Tests for ingesting, reading and auditing topic dumps. Payloads and commit lines are synthetic, some deliberately malformed."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from streamlens.jobs.ingest.telemetry import committed_offsets_upsert
from streamlens.jobs.ingest.topics import decode_messages, ingest_output_log
from streamlens.jobs.topics.delivery import (
    backlog_over_time,
    dedupe_output_stream,
    delivery_audit,
    output_stalls_stream,
    replay_bursts,
)
from streamlens.jobs.topics.progress import input_progress_job
from streamlens.jobs.topics.reading import (
    committed_read,
    log_integrity_check,
    offsets_as_of,
)
from tests.support import Dataset, read_published, record, read_report_lines, rows


def commit(offset, time_ms, group="benchmark-group-a"):
    return f"[{group},benchmark-input,2]::[OffsetMetadata[{offset},NO_METADATA],CommitTime {time_ms},ExpirationTime 9]"


def test_decode_quarantines_malformed_rows_or_raises_in_strict_mode(spark, data, out):
    data.add("input_log", [(1, 0, 0, 0, "17 3 extra"), (1, 0, 1, 0, "17  3")] * 2)
    with pytest.raises(PySparkException, match="run 1, partition 0, offset 1"):
        decode_messages(spark, data.path, out, strict=True)
    assert not list(Path(out).glob("*/version=*"))

    decode_messages(spark, data.path, out)
    assert rows(read_published(spark, out, "decoded")) == [
        (1, 0, 0, True, 17, 3, 352, None, "messages"),
        (1, 0, 1, False, None, None, None, "17  3", "quarantine"),
    ]


def test_ingest_deduplicates_overlapping_dumps(spark, data, out, tmp_path):
    output_log = [
        (1, 0, 0, 1040, record(1000)),
        (1, 0, 1, 1050, '{"inputTS":10'),
        (1, 0, 2, 990, '{"inputTS":"ms1000"}'),
    ]
    later_dump = Dataset(tmp_path / "later")
    data.add("output_log", output_log[:2])
    later_dump.add("output_log", output_log[1:])
    ingest_output_log(spark, data.path, out)
    assert rows(
        ingest_output_log(spark, later_dump.path, out), "log_offset", "latency_ms"
    ) == [(0, 40), (1, None), (2, -10)]


def test_committed_read_uses_first_transaction_marker_in_same_partition(spark, data):
    payloads = [
        (1, 0, offset, 0, "x", txn_id) for offset, txn_id in enumerate([None, 1, 2, 3])
    ]
    markers = [
        (1, 0, 4, 0, None, 1, "commit"),
        (1, 0, 5, 0, None, 2, "abort"),
        (1, 0, 6, 0, None, 2, "commit"),
    ]
    data.add("output_log", [*payloads, *markers, (1, 1, 0, 0, None, 3, "commit")])
    assert rows(committed_read(spark, data.path), "log_offset") == [(0,), (1,)]
    assert rows(committed_read(spark, data.path, committed=False), "log_offset") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_detects_offset_gaps_across_bitmask_boundaries(spark, data):
    data.add(
        "input_log",
        [
            (1, 0, offset, 0, "" if offset == 63 else "x")
            for offset in (-1, 0, 63, 63, 64, 127, 192)
        ],
    )
    assert rows(log_integrity_check(spark, data.path)) == [
        ("input", 1, 0, 6, 1, 188, 3, 1, 1.0)
    ]


def test_offsets_are_forward_filled_for_idle_partitions(spark, data):
    data.add("output_log", [(1, 0, 10, 500), (1, 0, 12, 1000), (1, 0, 11, 2500)])
    offsets = rows(offsets_as_of(spark, data.path), "tick_ms", "high_offset")
    assert offsets == [(0, 10), (1000, 13), (2000, 13), (3000, 13)]


def test_audit_reports_lost_duplicated_and_unexpected_messages(spark, data, out):
    data.add(
        "input_log",
        [(1, 0, seq, 0, f"5 {seq}") for seq in (1, 2, 3)] + [(2, 0, 0, 0, "5 1")],
    )
    delivered = [
        (1, 0, offset, 0, record(5, seq)) for offset, seq in enumerate([1, 2, 2, 4])
    ]
    data.add("output_log", [*delivered, (1, 0, 9, 0, record(5, 3), 7)])
    assert rows(delivery_audit(spark, data.path, out)) == [(1, 3, 4, 1, 1, 1, False)]
    faults = rows(
        read_published(spark, out, "faults"), "seq", "lost", "duplicated", "unexpected"
    )
    assert faults == [(2, 0, 1, 0), (3, 1, 0, 0), (4, 0, 0, 1)]


def test_replay_burst_ends_only_on_new_message(spark, data):
    payloads = [
        record(10),
        record(30),
        record(10),
        "{",
        record(30),
        record(40),
        record(40),
    ]
    data.add(
        "output_log",
        [(1, 0, 2 * index, index, payload) for index, payload in enumerate(payloads)],
    )
    assert rows(replay_bursts(spark, data.path)) == [
        (1, 0, 4, 8, 2, 20),
        (1, 0, 12, 12, 1, 0),
    ]


def test_backlog_interval_includes_input_time_and_excludes_output_time(spark, data):
    data.add(
        "input_log",
        [(1, 0, 0, 1000, "0 1"), (1, 0, 1, 1900, "0 2"), (1, 0, 2, 0, "0 3")],
    )
    data.add(
        "output_log", [(1, 0, 0, 3000, record(0, 1)), (1, 0, 1, 3001, record(0, 2))]
    )
    assert rows(backlog_over_time(spark, data.path)) == [
        (1, 1000, 1, 0),
        (1, 2000, 2, 1000),
        (1, 3000, 1, 1100),
    ]


def test_deduplicates_messages_across_partitions_and_restarts(spark, data, out):
    data.add(
        "output_log",
        [(1, 0, 0, 7, record(5, 1))] * 3
        + [(1, 0, 1, 7, record(5, 2), 4), (1, 0, 2, 7, "{")],
    )
    dedupe_output_stream(spark, data.path, out)
    data.add(
        "output_log",
        [
            (1, 1, 0, 900_000, record(5, 1)),
            (1, 1, 1, 8, record(6, 1)),
            (2, 0, 0, 9, record(5, 1)),
        ],
    )
    deduplicated_rows = rows(dedupe_output_stream(spark, data.path, out))
    assert deduplicated_rows == [
        (1, 5, 1, 0, 0, 7),
        (1, 6, 1, 1, 1, 8),
        (2, 5, 1, 0, 0, 9),
    ]


def test_late_rows_split_and_retract_stalls(spark, data, out):
    data.add(
        "output_log", [(1, 0, time_ms, time_ms) for time_ms in (0, 10_000, 14_000)]
    )
    assert rows(output_stalls_stream(spark, data.path, out), "from_ms", "until_ms") == [
        (0, 10_000),
        (10_000, 14_000),
    ]
    data.add("output_log", [(1, 0, time_ms, time_ms) for time_ms in (3000, 12_000)])
    assert rows(output_stalls_stream(spark, data.path, out), "from_ms", "until_ms") == [
        (0, 3000),
        (3000, 10_000),
    ]


def test_older_commit_does_not_override_tombstone(spark, data, out):
    tombstone = "[benchmark-group-a,benchmark-input,2]::NULL"
    steps = [
        ({1: commit(5, 0), 9: "end of dump"}, [(5,)]),
        ({3: tombstone}, []),
        ({2: commit(7, 0)}, []),
    ]
    for lines, expected in steps:
        data.add(
            "log_lines",
            [(1, "commits", line_no, line) for line_no, line in lines.items()],
        )
        assert (
            rows(committed_offsets_upsert(spark, data.path, out), "committed_offset")
            == expected
        )
    assert rows(spark.read.parquet(f"{out}/quarantine")) == [(1, 9, "end of dump")]


def test_input_progress_uses_consumer_group_with_latest_commit(spark, data, out):
    active_group_commits = [commit(100, 1000), commit(150, 1500), commit(0, 2000)]
    lines = [
        commit(1, 0, "benchmark-group-old"),
        *active_group_commits,
        commit(1, 0, "some-tool"),
    ]
    data.add(
        "log_lines",
        [(1, "commits", line_no, line) for line_no, line in enumerate(lines, start=1)],
    )
    assert rows(input_progress_job(spark, data.path, out), "line_no", "input_rate") == [
        (2, None),
        (3, 100),
        (4, None),
    ]
    assert read_report_lines(out, "run_id=1")[:2] == [
        ["PARTITION", "OFFSET", "TS"],
        ["2", "100", "1000"],
    ]
