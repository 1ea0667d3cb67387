"""Tests for latency sampling, reports and statistics."""

import random
import time
from bisect import bisect_left, bisect_right

from streamlens.jobs.latency.analysis import (
    latency_percentiles_approx,
    rolling_latency_stats,
    visibility_latency,
)
from streamlens.jobs.latency.live import live_visibility_latency
from streamlens.jobs.latency.reports import (
    committed_latency_report_job,
    latency_report_job,
    steady_state_latency,
    stride_sample,
)
from tests.support import config, read_published, record, read_report_lines, rows


def make_output_partition(latencies, run_id=1, part_no=0):
    """Build one partition of output log rows, created one second apart with the given latencies."""
    return [
        (run_id, part_no, offset, 1000 * offset + latency, record(1000 * offset))
        for offset, latency in enumerate(latencies)
    ]


def test_visibility_latency_is_measured_to_commit_time(spark, data):
    data.add(
        "output_log",
        [(1, 0, 0, 1040, record(1000), 1), (1, 0, 1, 6000, None, 1, "commit")],
    )
    assert rows(visibility_latency(spark, data.path)) == [
        (1, 0, 0, 1000, 6000, 5000, 4960)
    ]


def test_stride_sample_skips_resolution_records_before_each_sample(spark, data):
    data.add("output_log", make_output_partition([0] * 10))
    assert rows(stride_sample(spark, data.path, resolution=2), "log_offset") == [
        (2,),
        (5,),
        (8,),
    ]


def test_latency_report_is_truncated_to_shortest_partition(spark, data, out):
    data.add(
        "output_log",
        make_output_partition([5, 6, 7], part_no=2)
        + make_output_partition([8, -9], part_no=10),
    )
    # Run 2 has a partition that contains only a synthetic, truncated payload.
    data.add(
        "output_log",
        [*make_output_partition([1, 2, 3], run_id=2), (2, 1, 0, 0, '{"inputTS":1')],
    )
    assert rows(latency_report_job(spark, data.path, out), "run_id", "sample_no") == [
        (1, 1),
        (1, 2),
    ]
    assert read_report_lines(out, "run_id=1") == [
        [
            "INPUT-2",
            "OUTPUT-2",
            "VISIBLE-2",
            "LATENCY-2",
            "INPUT-10",
            "OUTPUT-10",
            "VISIBLE-10",
            "LATENCY-10",
        ],
        ["0", "5", "0", "5", "0", "8", "0", "8"],
        ["1000", "1006", "0", "6", "1000", "991", "0", "-9"],
    ]
    assert [len(line) for line in read_report_lines(out, "run_id=2")] == [8]
    assert rows(read_published(spark, out, "quarantine")) == [(2, 1, 0, '{"inputTS":1')]


def test_committed_latency_report_derives_stride_from_rate(spark, data, out):
    data.add(
        "experiment_runs",
        [(run_id, 1, 1, 0, config(transactional="true", rate=5)) for run_id in (1, 2)],
    )
    records = [(*row, 1 if row[2] < 6 else 2) for row in make_output_partition([1] * 9)]
    data.add(
        "output_log",
        [
            *records,
            (1, 0, 9, 9000, None, 1, "commit"),
            (1, 0, 10, 9000, None, 2, "abort"),
        ],
    )
    data.add("output_log", [(2, 0, 0, 0, "unreadable, and in no transaction")])
    committed_latency_report_job(spark, data.path, out)
    assert rows(read_published(spark, out, "quarantine"), "run_id") == [(2,)]
    assert read_report_lines(out, "run_id=2") == [
        ["INPUT-0", "OUTPUT-0", "VISIBLE-0", "LATENCY-0"]
    ]
    assert read_report_lines(out, "run_id=1")[1:] == [
        ["2000", "2001", "9000", "7000"],
        ["5000", "5001", "9000", "4000"],
    ]


def test_steady_state_drops_first_eight_and_last_nine_samples(spark, data):
    data.add(
        "output_log",
        make_output_partition(range(1, 21))
        + make_output_partition(range(17), part_no=1),
    )
    assert rows(steady_state_latency(spark, data.path)) == [
        (1, 0, 3, 10),
        (1, 1, 0, None),
    ]


def test_rolling_statistics_truncate_toward_zero(spark, data):
    data.add("output_log", make_output_partition([-4, 1, 10, 2]))
    stats_df = rolling_latency_stats(spark, data.path, history=3).drop(
        "run_id", "part_no"
    )
    assert rows(stats_df) == [
        (0, 1, -4, -4, -4),
        (1, 2, -1, -1, 1),
        (2, 3, 2, 1, 10),
        (3, 3, 4, 2, 10),
    ]


def test_approx_percentiles_stay_within_rank_error_bound(spark, data):
    rng = random.Random(5)
    latencies_by_run = {
        1: [int(rng.lognormvariate(9, 2)) for _ in range(60_000)],
        2: [-3],
        3: [7, 7, 9],
    }
    log_rows = [
        row
        for run_id, latencies in latencies_by_run.items()
        for row in make_output_partition(latencies, run_id)
    ]
    for file_no in range(6):
        data.add("output_log", log_rows[file_no::6] + log_rows[:5])
    sorted_by_run = {
        None: sorted(sum(latencies_by_run.values(), [])),
        **{run: sorted(values) for run, values in latencies_by_run.items()},
    }

    estimates = rows(latency_percentiles_approx(spark, data.path))
    assert [per_mille for _, per_mille, _, _ in estimates] == [500, 900, 990, 999] * 4
    for run_id, per_mille, n, latency in estimates:
        min_rank = bisect_left(sorted_by_run[run_id], latency) + 1
        max_rank = bisect_right(sorted_by_run[run_id], latency)
        assert n == len(sorted_by_run[run_id]) and min_rank <= max_rank
        assert (
            min_rank - (0.0005 * n + 1)
            <= per_mille * n / 1000
            <= max_rank + (0.0005 * n + 1)
        )


def test_approx_percentiles_preserve_precision_of_large_values(spark, data):
    data.add("output_log", [(1, 0, 0, 0, record(123456789012345679))])
    assert set(rows(latency_percentiles_approx(spark, data.path), "latency_ms")) == {
        (-123456789012345679,)
    }


def test_replayed_dump_emits_all_records_at_commit_time(spark, data):
    data.add(
        "output_log",
        [
            (1, 0, 0, 10, record(0)),
            (1, 0, 1, 20, record(5), 1),
            (1, 0, 2, 900, None, 1, "commit"),
        ],
    )
    assert rows(live_visibility_latency(spark, data.path), "seen_ms", "latency_ms") == [
        (10, 10),
        (900, 895),
    ]


def test_live_reader_starts_at_latest_offset_and_emits_records_on_commit(
    spark, data, out
):
    def poll_latencies():
        latencies_df = live_visibility_latency(
            spark, data.path, out, attach_after_ms=None
        )
        return rows(
            latencies_df, "log_offset", "visible_latency_ms", "seen_ms", "latency_ms"
        )

    data.add("output_log", [(1, 0, 0, 10, record(0))])
    assert poll_latencies() == []

    new_records = [
        (1, 0, 1, 20, record(5)),
        (1, 0, 2, 30, record(5), 1),
        (1, 0, 3, 40, record(5), 2),
    ]
    data.add("output_log", new_records * 2)
    (non_transactional_row,) = poll_latencies()
    assert non_transactional_row[:2] == (1, 15)

    committed_ms = int(time.time() * 1000)
    data.add(
        "output_log",
        [
            *new_records,
            (1, 0, 4, 500, None, 1, "commit"),
            (1, 0, 5, 500, None, 2, "abort"),
        ],
    )
    first_row, (offset, visible_latency, seen_ms, latency) = poll_latencies()
    assert first_row == non_transactional_row
    assert (offset, visible_latency, latency) == (2, 495, seen_ms - 5)
    assert committed_ms <= seen_ms <= time.time() * 1000


def test_live_reader_can_attach_after_warm_up(spark, data, out):
    data.add(
        "output_log", make_output_partition([0] * 5) + [(1, 1, 0, 4000, record(0))]
    )
    latencies_df = live_visibility_latency(spark, data.path, out, attach_after_ms=3000)
    assert rows(latencies_df, "part_no", "log_offset") == [(0, 3), (0, 4), (1, 0)]
