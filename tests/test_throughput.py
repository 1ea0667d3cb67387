"""Tests for throughput derived from offset polls and metrics, and for the impact of task kills on it."""

from streamlens.jobs.cluster.metrics import metric_latency_job, metric_throughput_job
from streamlens.jobs.recovery.impact import (
    failure_spread,
    recovery_impact,
    recovery_report_job,
)
from streamlens.jobs.throughput.capacity import (
    active_mean_throughput,
    peak_throughput_job,
    sustainable_throughput_job,
)
from streamlens.jobs.throughput.series import throughput_report_job
from tests.support import Dataset, polls, read_published, read_report_lines, rows


def test_measured_rates_are_truncated_after_summing(spark, data, out):
    data.add(
        "offset_polls",
        polls(1, [3, -3], step_ms=2000) + polls(1, [3], part_no=4, step_ms=2000),
    )
    assert rows(throughput_report_job(spark, data.path, out)) == [
        (1, 2000, 3, [1, 1]),
        (1, 4000, -1, [-1, 0]),
    ]
    assert read_report_lines(out, "run_id=1") == [
        ["TIME", "THROUGHPUT", "PART-0", "PART-4"],
        ["2000", "3", "1", "1"],
        ["4000", "-1", "-1", "0"],
    ]


def test_reported_rates_are_truncated_before_summing(spark, data, out):
    readings = {"v/0": "1.5", "v/1": "1.5", "v/2": "NaN"}
    data.add(
        "probes",
        [
            (1, 7, "rate", subject, f'[{{"value":"{value}"}}]')
            for subject, value in readings.items()
        ]
        * 2,
    )
    assert rows(metric_throughput_job(spark, data.path, out)) == [(1, 7, 3, 1, 2)]
    assert read_report_lines(out, "run_id=1") == [["TIME", "THROUGHPUT"], ["7", "2"]]


def test_missing_statistic_is_blank_in_report(spark, data, out):
    subject = "latency.operator_id.v.operator_subtask_index.0.latency_p99"
    data.add("probes", [(1, 7, "latency", subject, '[{"value":"12.9"}]')])
    metric_latency_job(spark, data.path, out)
    assert read_report_lines(out, "run_id=1") == [
        ["TIME", "LATENCY_MEAN", "LATENCY_MEDIAN", "LATENCY_P99"],
        ["7", "", "", "12"],
    ]


def test_active_mean_skips_idle_polls_and_avoids_rounding_error(spark, data):
    data.add("offset_polls", polls(1, [0, 10, 0, 15]) + polls(2, [0]) + polls(3, []))
    data.add("offset_polls", polls(4, [1, 1, 7], step_ms=3000))
    assert rows(active_mean_throughput(spark, data.path).drop("topic")) == [
        (1, 4, 2, 12),
        (2, 1, 0, None),
        (3, 0, 0, None),
        (4, 3, 3, 1),
    ]


def test_attempts_are_weighted_equally_regardless_of_duration(spark, data, out):
    data.add("experiment_runs", [(run_id, 9, run_id, 0) for run_id in (1, 2, 3)])
    data.add(
        "offset_polls",
        polls(1, range(1, 21)) + polls(2, [21] * 50) + polls(3, [99] * 17),
    )
    means_df = sustainable_throughput_job(spark, data.path, out)
    assert rows(means_df) == [
        (1, 9, 3, 10, 15),
        (2, 9, 33, 21, 15),
        (3, 9, 0, None, 15),
    ]
    assert rows(read_published(spark, out, "experiments")) == [(9, 15)]


def test_peak_throughput_uses_first_seven_intervals(spark, data, out):
    data.add(
        "offset_polls",
        polls(1, [20, 0, 20, 20, 20, 20, 300, 9000], step_ms=20_000) + polls(2, [0]),
    )
    assert rows(peak_throughput_job(spark, data.path, out)) == [
        (1, 50, 15, 7.5),
        (1, 90, 15, 13.5),
    ]


def test_recovery_completes_at_90_percent_of_baseline_after_minimum(spark, data):
    data.add("offset_polls", polls(1, [10, 10, 10, 0, 0, 8, 9, 30]))
    data.add("kill_records", [(1, "a", 0, 0, 2000), (2, "b", 0, 0, 2000)])
    assert rows(
        recovery_impact(spark, data.path),
        "run_id",
        "baseline",
        "min_rate",
        "min_ms",
        "recovery_ms",
    ) == [
        (1, 10.0, 0, 4000, 5000),
        (2, None, None, None, None),
    ]


def test_failure_spread_is_classified_by_stalled_partitions(spark, data):
    stalled, healthy = [1, 0, 0, 1], [1, 0, 1, 1]
    runs = {1: (stalled, stalled), 2: (stalled, healthy), 3: (healthy, healthy)}
    for run_id, (first_partition, second_partition) in runs.items():
        data.add(
            "offset_polls",
            polls(run_id, first_partition) + polls(run_id, second_partition, part_no=1),
        )
    data.add("kill_records", [(run_id, "a", 0, 0, 0) for run_id in runs])
    assert rows(failure_spread(spark, data.path), "run_id", "spread") == [
        (1, "all"),
        (2, "some"),
        (3, "none"),
    ]


def test_recovery_report_upserts_only_reprocessed_run(spark, data, out, tmp_path):
    data.add("experiment_runs", [(1, 1, 1, 0), (2, 1, 2, 0)])
    recovery_report_job(spark, data.path, out)

    updated_data = Dataset(tmp_path / "again")
    updated_data.add("experiment_runs", [(1, 1, 1, 0)])
    updated_data.add("kill_records", [(1, "a", 0, 0, 1000)])
    updated_data.add("offset_polls", polls(1, [10, 0, 4]))
    assert rows(recovery_report_job(spark, updated_data.path, out)) == [
        (1, 1, 1000, 10.0, 2.0, 1000, None, None),
        (2, 0, None, None, None, 0, None, None),
    ]
