"""Small hand-computed cases for jobs that have no explicit expected rows in other tests. All names are fictional."""

import json

import pytest

from streamlens.jobs.catalog import all_jobs
from tests.support import config, polls, record, rows

SECOND_US = 1_000_000


@pytest.fixture
def run(spark, configure, data):
    configure({"spark.sql.shuffle.partitions": 2})

    def run_job(name, options=None, **tables):
        for table, records in tables.items():
            data.add(table, records)
        return rows(all_jobs()[name](spark, data.path, **options or {}))

    return run_job


def make_output_partition(append_latency_pairs, run_id=1, part_no=0):
    return [
        (run_id, part_no, offset, append_ms, record(append_ms - latency_ms, offset))
        for offset, (append_ms, latency_ms) in enumerate(append_latency_pairs)
    ]


def commit(line_no, offset, time_ms, group="benchmark-group-1"):
    line = f"[{group},benchmark-input,0]::[OffsetMetadata[{offset},NO_METADATA],CommitTime {time_ms},ExpirationTime 1]"
    return 1, "commits", line_no, line


def make_placement_probes(time_ms, *hosts, run_id=1):
    """Build probe responses that assign the subtasks of a single-stage job to ``hosts``."""
    task_managers_json = json.dumps(
        {"taskmanagers": [{"host": f"{host}:6121"} for host in hosts]}
    )
    return [
        (run_id, time_ms, "job", "j", '{"vertices":[{"id":"v"}]}'),
        (run_id, time_ms, "hosts", "v", task_managers_json),
    ]


def make_network_snapshot(host, time_ms, rx_bytes, tx_bytes):
    return 1, host, time_ms, f"heading\n eth0: {rx_bytes} 0 0 0 0 0 0 0 {tx_bytes}"


def test_window_join_keeps_duplicate_matches_within_window(run):
    auctions = [(1, 5, 10, None, None, 100, 0, 9 * SECOND_US)]
    bids = [(1, 7, 150, 0), (1, 7, 150, 0), (1, 8, 200, 10 * SECOND_US), (2, 7, 1, 0)]
    assert (
        run("window_join", auctions=auctions, bids=bids) == [(1, 0, 5, 100, 7, 150)] * 2
    )


def test_new_sellers_matches_auction_before_registration_in_same_window(run):
    persons = [
        (1, "Ada", None, None, None, 9 * SECOND_US),
        (2, "Bo", None, None, None, 9 * SECOND_US),
    ]
    auctions = [
        (auction_id, seller_id, 10, None, None, 1, 1, opened_us)
        for auction_id, seller_id, opened_us in [
            (1, 1, 0),
            (1, 1, 0),
            (2, 2, 10 * SECOND_US),
        ]
    ]
    assert run("auction_new_sellers", persons=persons, auctions=auctions) == [
        (1, "Ada", 0, 1)
    ]


def test_top_value_breaks_ties_by_highest_event_id(run):
    events = [
        (1, 0, 7, "a", 5.0),
        (2, 9, 7, "a", 5.0),
        (3, 9, 7, "a", 1.0),
        (4, 9, 7, "a", float("nan")),
    ]
    assert run("top_value_window", events=events) == [(7, 0, 2, 5.0, 3)]


def test_forward_jobs_preserve_key_unless_window_merges_messages(run):
    input_log = [(1, 0, 0, 0, "10 0"), (1, 1, 0, 0, "20 1"), (1, 0, 1, 0, "1000 2")]
    windows = run("forward_window_job", {"slide_ms": 1000}, input_log=input_log)
    assert windows == [(1, 0, 2, 20, 1, 241), (1, 1000, 1, 1000, 2, 169)]
    assert run("forward_map_job")[0] == (1, 0, 0, '{"inputTS":10,"data":0,"key":803}')


def test_generated_window_job_aggregates_totals(run):
    run_config = config(
        graph_only="true",
        operator_name="window",
        shuffle="false",
        slide_ms=1000,
        rate=3,
    )
    assert run(
        "generated_window_job",
        {"seconds": 2},
        experiment_runs=[(1, 1, 1, 0, run_config)],
    ) == [(1, 2, 4, 3, 7)]


def test_latest_message_selection_and_encoding(run):
    messages = [(1, 500, -3, 0, 7), (2, 500, -3, 0, 8), (3, 400, 6, 0, 9)]
    assert run("latest_per_key_upsert", messages=messages) == [
        (-3, 500, 2, 2),
        (6, 400, 3, 1),
    ]
    assert run("global_sliding_latest", {"slide_ms": 1000, "keyspace": 10}) == [
        (0, 3, 500, 2, -3, 4)
    ]
    assert run("encode_messages")[0] == (0, 7, '{"inputTS":500,"data":1,"key":-3}')


def test_consumer_lag_and_resume_offset_use_committed_offsets(run):
    lines = [commit(1, 2, 100), commit(2, 9, 150, "other"), commit(3, 4, 300)]
    input_polls = [(1, "benchmark-input", 0, time_ms, 5) for time_ms in (50, 200, 300)]
    assert run("consumer_lag", log_lines=lines, offset_polls=input_polls) == [
        (1, 0, 50, None, None, None),
        (1, 0, 200, 2, 3, 100),
        (1, 0, 300, 4, 1, 0),
    ]
    input_log = [(1, 0, offset, 60 * offset) for offset in range(5)] + [(1, 1, 7, 0)]
    resume_points = run(
        "resume_from_commits", input_log=input_log, kill_records=[(1, "a", 0, 0, 200)]
    )
    assert resume_points == [(1, 0, 2, True, 2, 1), (1, 1, 7, False, 1, 0)]
    assert run("ingest_commit_log")[1] == (1, 2, "other", "benchmark-input", 0, 9, 150)


def test_transactions_are_closed_by_their_first_marker(run):
    output_log = [
        (1, 0, 0, 10, "x", 1),
        (1, 0, 1, 25, None, 1, "abort"),
        (1, 0, 2, 30, None, 1, "commit"),
    ]
    output_log.append((1, 0, 3, 40, "x", 2))
    assert run("transaction_commits_job", output_log=output_log * 2) == [
        (1, 0, 1, 1, "abort", 10, 25, 15),
        (1, 0, 2, 1, "open", 40, None, None),
    ]


def test_systems_are_compared_to_best_result_for_same_config(run):
    runs = [
        (1, 1, 1, 0, config()),
        (2, 2, 1, 0, config(system_name="rollback")),
        (3, 3, 1, 0, config(stages=2)),
    ]
    output_log = (
        make_output_partition([(99, 5), (99, 50)])
        + make_output_partition([(99, 8), (99, 9)], run_id=2)
        + make_output_partition([(99, 1)], run_id=3)
    )
    assert run("system_comparison", experiment_runs=runs, output_log=output_log) == [
        (config(system_name=""), "rollback", 1, 2, 8, 9, 3, 0),
        (config(system_name=""), "standby", 1, 2, 5, 50, 0, 41),
    ]


def test_reported_rates_are_compared_to_trailing_five_second_throughput(run):
    readings = [
        (2000, 0, "9.9"),
        (2000, 1, "9.9"),
        (3000, 0, "NaN"),
        (6000, 0, "19"),
        (9000, 0, "1"),
    ]
    probes = [
        (1, time_ms, "rate", f"v/{subtask}", f'[{{"value":"{value}"}}]')
        for time_ms, subtask, value in readings
    ]
    assert run("metric_accuracy", probes=probes, offset_polls=polls(1, [10, 20])) == [
        (1, 2, 18.5, 2.0, 3.0)
    ]
    assert [row[3:] for row in run("partition_throughput")] == [
        (1000, 1000, 10, 10),
        (2000, 1000, 20, 20),
    ]


def test_live_series_deduplicate_records_and_skip_transaction_markers(run):
    output_log = [
        *make_output_partition([(1200, 300), (1999, 100)]) * 2,
        (1, 0, 2, 1500, None, 1, "commit"),
    ]
    series = run(
        "live_throughput_stream",
        input_log=[(1, 0, 0, 950, "900 0")] * 2,
        output_log=output_log,
    )
    assert series == [(1, 0, 1, 0), (1, 1000, 0, 2)]
    assert run("live_latency_stream") == [(1, 0, 1000, 2, 100, 200.0, 300)]
    assert run("latency_breakdown_stream") == [(1, 900, 0, 50, 250)]


def test_latency_by_failure_phase_and_sampling_stride(run):
    output_log = make_output_partition([(100, 1), (101, 7), (30_100, 3), (30_101, 5)])
    assert run(
        "latency_by_failure_phase",
        output_log=output_log,
        kill_records=[(1, "a", 0, 0, 100)],
    ) == [
        (1, "after", 1, 5.0, 5, 5, 5),
        (1, "before", 1, 1.0, 1, 1, 1),
        (1, "recovery", 2, 5.0, 3, 7, 7),
    ]
    assert run("stride_sampling_error")[:2] == [
        (1, 2, 1, 3.0, 3, 4.0, 7),
        (1, 201, 0, None, None, 4.0, 7),
    ]


def test_run_catches_up_when_no_partition_has_mostly_high_latency(run):
    output_log = make_output_partition(
        [(900, 4), (1000, 9), (2000, 9), (2001, 10), (4500, 10), (4600, 9)]
    )
    output_log += make_output_partition(
        [(2500, 1), (2600, 1)], part_no=1
    ) + make_output_partition([(2000, 1)], run_id=2)
    kills = [(run_id, "a", 0, 0, 1000) for run_id in (1, 2, 3)]
    assert run("catch_up_time", output_log=output_log, kill_records=kills) == [
        (1, 1000, 9, 1, 3),
        (2, 1000, None, None, None),
    ]


def test_steady_state_report_joins_throughput_and_latency(run):
    runs = [(1, 1, 1, 0, None), (2, 1, 2, 0, None)]
    output_log = make_output_partition(
        [(1000 * n, n) for n in range(19)]
    ) + make_output_partition([(1000 * n + 30, 30) for n in range(18)], part_no=1)
    report = run(
        "steady_state_report_job",
        experiment_runs=runs,
        offset_polls=polls(1, range(19)),
        output_log=output_log,
    )
    assert report == [(1, 2, 8, 3, 15), (2, 0, None, 0, None)]


def test_attempts_are_aligned_on_kill_time(run):
    tables = {
        "experiment_runs": [(1, 7, 1, 0, None), (2, 7, 2, 0, None)],
        "kill_records": [(1, "a", 0, 0, 1500), (2, "a", 0, 0, 1000)],
        "offset_polls": polls(1, [10, 2]) + polls(2, [4]),
    }
    assert run("kill_aligned_throughput", **tables) == [
        (7, -1, 1, 10.0, 10.0, 10.0),
        (7, 0, 2, 2.0, 3.0, 4.0),
    ]


def test_auction_kill_audit_covers_all_statuses(run):
    runs = [(run_id, 1, 1, 0, "5;2;0;100;1") for run_id in range(1, 7)] + [
        (7, 1, 1, 0, "5;2;-1;100;1")
    ]
    killed_tasks = [
        (2, "a", 1),
        (3, "a", 0),
        (3, "b", 1),
        (4, None, 0),
        (5, "b", 0),
        (6, "a", 0),
    ]
    kills = [(run_id, host, 0, subtask, 50) for run_id, host, subtask in killed_tasks]
    probes = [
        probe
        for run_id in (4, 5, 6)
        for placement in [(50, "a"), (60, "c"), (70, "d")]
        for probe in make_placement_probes(*placement, run_id=run_id)
    ]
    audit = run(
        "auction_kill_audit", experiment_runs=runs, kill_records=kills, probes=probes
    )
    assert [row[-1] for row in audit] == [
        "no_kill",
        "wrong_task",
        "extra_kills",
        "unverified",
        "wrong_host",
        "ok",
    ]
    assert audit[-1] == (6, 5, 0, 1, 50, "a", "a", "d", "ok")


def test_network_traffic_is_aggregated_by_host_stage(run):
    assert run("task_placement", probes=make_placement_probes(5, "a")) == [
        (1, 5, 0, 0, "v", "a")
    ]
    snapshots = [
        make_network_snapshot("a", 0, 10, 5),
        make_network_snapshot("a", 1, 30, 2),
        make_network_snapshot("a", 2, 31, 9),
        make_network_snapshot("b", 0, 7, 7),
    ]
    assert run("network_by_stage", net_snapshots=snapshots) == [
        (1, -1, 1, 0, 0),
        (1, 0, 1, 21, 7),
    ]
    assert run("ingest_net_counters")[0] == (1, "a", 0, 10, 5)


def test_failed_tasks_and_output_growth_are_parsed_from_text(run):
    lines = [
        (1, "master", 1, "rig - Map - 1 RUNNING to FAILED."),
        (1, "master", 2, "- RUNNING to FAILED. "),
    ]
    assert run("failed_tasks", log_lines=lines) == [
        (1, 1, "- Map - 1 RUNNING to FAILED.")
    ]
    line_count_probes = [
        (1, time_ms, "lines", "a", f"{count} logs/a.out")
        for time_ms, count in enumerate([0, 5, 5, 6])
    ]
    assert run("output_growth", probes=line_count_probes) == [(1, "a", 3)]
