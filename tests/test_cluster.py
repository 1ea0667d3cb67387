"""Test run configs, task placement, network counters, logs and health checks. All responses and log lines are synthetic."""

import json

from streamlens.jobs.cluster.hosts import failover_hosts, standby_hosts
from streamlens.jobs.cluster.logs import (
    checkpoint_durations,
    log_error_events,
    output_preview,
    task_downtime,
)
from streamlens.jobs.cluster.network import network_rates, network_report_job
from streamlens.jobs.cluster.setup import kill_audit, provisioning_check
from streamlens.jobs.ingest.runs import ingest_run_configs
from streamlens.jobs.ingest.telemetry import ingest_metrics
from streamlens.jobs.recovery.impact import rollback_distance, soak_check_job
from tests.support import Dataset, config, read_published, read_report_lines, rows


def make_placement_probes(time, *hosts):
    """Build probe rows that place one stage's subtasks on ``hosts``."""
    response = json.dumps(
        {"taskmanagers": [{"host": f"{host}:6121"} for host in hosts]}
    )
    return [
        (1, time, "job", "j", '{"vertices":[{"id":"v"}]}'),
        (1, time, "hosts", "v", response),
    ]


def make_network_snapshot(host, time, rx, tx):
    return 1, host, time, f"device\n  eth0: {rx} 40 0 0 0 0 0 0 {tx} 55\n"


def make_log_line(second, message, level="INFO"):
    return f"1970-01-01 00:00:{second:02},000 {level}  graph  - {message}"


def master(*lines):
    return [(1, "master", line_no, line) for line_no, line in enumerate(lines, start=1)]


def test_run_configs_are_upserted_by_run_id_and_invalid_ones_reported(
    spark, data, out, tmp_path
):
    legacy_config = "5000;100;2;2;1;0;1;0.1;false;10;map;single_kill;3;true"
    data.add(
        "experiment_runs",
        [(1, 1, 1, 0, config(kill_stage=1)), (2, 2, 1, 0, "5;3;0;fast;2")],
    )
    ingest_run_configs(spark, data.path, out)
    assert rows(read_published(spark, out, "invalid")) == [(2, 5, "5;3;0;fast;2")]

    corrected = Dataset(tmp_path / "corrected")
    corrected.add("experiment_runs", [(2, 2, 1, 0, legacy_config)])
    runs_df = ingest_run_configs(spark, corrected.path, out)
    assert rows(runs_df, "run_id", "valid", "kill_stage", "slide_ms") == [
        (1, True, 0, 100),
        (2, True, 1, 100),
    ]


def test_unparseable_metric_responses_are_quarantined(spark, data, out):
    data.add(
        "probes",
        [(1, 0, "rate", "v/3", "[]"), (1, 0, "rate", "no form", '[{"value":2.5}]')],
    )
    metrics_df = ingest_metrics(spark, data.path, out)
    assert rows(metrics_df, "subject", "subtask", "reading") == [
        ("no form", None, 2),
        ("v/3", 3, None),
    ]
    assert rows(read_published(spark, out, "quarantine"), "subject", "raw_reply") == [
        ("v/3", "[]")
    ]


def test_hosts_only_in_worker_list_or_placement_are_standby_or_gone(spark, data):
    data.add(
        "probes",
        [
            *make_placement_probes(0, "a", "b", "x"),
            (1, 0, "workers", "j", "a\n b \n\nc\n"),
            *make_placement_probes(5, "unwatched"),
        ]
        * 2,
    )
    assert rows(standby_hosts(spark, data.path)) == [
        (1, 0, "c", "standby"),
        (1, 0, "x", "gone"),
    ]


def test_failover_is_the_first_placement_strictly_after_the_kill(spark, data):
    data.add(
        "probes",
        make_placement_probes(10, "a")
        + make_placement_probes(20, "b")
        + make_placement_probes(30, "c"),
    )
    data.add("kill_records", [(1, "a", 0, 0, kill_ms) for kill_ms in (9, 10, 30)])
    failovers = rows(failover_hosts(spark, data.path), "kill_ms", "new_host", "moved")
    assert failovers == [(9, "a", False), (10, "b", True), (30, None, None)]


def test_counter_reset_nulls_only_the_affected_rate(spark, data):
    data.add(
        "net_snapshots",
        [
            make_network_snapshot("a", 0, 500, 700),
            (1, "a", 1000, ""),
            make_network_snapshot("a", 2000, 900, 10),
        ],
    )
    assert rows(network_rates(spark, data.path)) == [
        (1, "a", 0, None, None),
        (1, "a", 2000, 200.0, None),
    ]


def test_network_series_are_named_after_tasks_and_standbys(spark, data, out):
    data.add(
        "probes", make_placement_probes(0, "x", "a") + make_placement_probes(9, "b")
    )
    data.add(
        "net_snapshots",
        [
            (1, "a", 5, None),
            make_network_snapshot("a", 0, 50, 70),
            make_network_snapshot("b", 0, 1, 2),
        ],
    )
    network_report_job(spark, data.path, out)
    task_series = read_report_lines(out, "run_id=1", "series=network-0-1")
    assert task_series == [["TIME", "RX", "TX"], ["0", "50", "70"], ["5", "", ""]]
    assert read_report_lines(out, "run_id=1", "series=network-standby-b")[1] == [
        "0",
        "1",
        "2",
    ]


def test_lines_without_timestamp_continue_the_previous_log_entry(spark, data):
    data.add(
        "log_lines",
        master(
            "banner",
            make_log_line(1, "fine"),
            make_log_line(2, "odd"),
            "\tat x",
            "",
            make_log_line(3, "bad", "WARN"),
        ),
    )
    events = rows(
        log_error_events(spark, data.path),
        "line_no",
        "log_level",
        "message",
        "trace_lines",
        "trace",
    )
    assert events == [(3, "INFO", "odd", 2, "\tat x\n"), (6, "WARN", "bad", 0, None)]


def test_output_preview_skips_the_banner(spark, data):
    data.add(
        "log_lines",
        [
            (1, f"{size}.out", n, "x")
            for size in (31, 33, 40)
            for n in range(1, size + 1)
        ],
    )
    expected = [("33.out", n) for n in range(29, 34)] + [
        ("40.out", n) for n in range(32, 37)
    ]
    assert rows(output_preview(spark, data.path), "file_name", "line_no") == expected


def test_downtime_ends_when_the_same_task_runs_again(spark, data):
    transitions = [
        (5, "Map", "FAILED"),
        (6, "Sink", "RUNNING"),
        (9, "Map", "RUNNING"),
        (20, "Map", "FAILED"),
    ]
    data.add(
        "log_lines",
        master(
            *(
                make_log_line(second, f"{task} switched from ANY to {state}.")
                for second, task, state in transitions
            )
        ),
    )
    data.add("kill_records", [(1, "a", 0, 0, 4000), (1, "a", 0, 0, 20_000)])
    failures = rows(
        task_downtime(spark, data.path), "line_no", "detect_ms", "downtime_ms"
    )
    assert failures == [(1, 1000, 4000), (4, 0, None)]


def test_checkpoint_ends_at_first_terminal_event_after_first_start(spark, data):
    events = [
        "1 abandoned",
        "1 started",
        "1 started",
        "1 completed (512 bytes)",
        "1 abandoned",
    ]
    events += ["2 started", "3 abandoned"]
    data.add(
        "log_lines",
        master(
            *(
                make_log_line(second, f"Checkpoint {event}.")
                for second, event in enumerate(events)
            )
        ),
    )
    assert rows(checkpoint_durations(spark, data.path)) == [
        (1, 1, 1000, "completed", 2000, 512),
        (1, 2, 5000, "pending", None, None),
    ]


def test_recovery_starts_from_a_checkpoint_completed_before_the_kill(spark, data):
    events = {
        1: "1 started",
        2: "1 completed (9 bytes)",
        6: "2 started",
        8: "2 completed (7 bytes)",
    }
    data.add(
        "log_lines",
        master(
            *(
                make_log_line(second, f"Checkpoint {event}.")
                for second, event in events.items()
            )
        ),
    )
    data.add(
        "kill_records",
        [(1, "a", 0, 0, 1500), (1, "a", 0, 0, 7000), (1, "b", 1, 0, 7000)],
    )
    assert rows(rollback_distance(spark, data.path)) == [
        (1, 1500, None, None, None),
        (1, 7000, 1, 9, 6000),
    ]


def test_kills_are_validated_against_run_config_and_placement(spark, data):
    single_kill = config(kill_type="single_kill", kill_stage=1)
    multi_kill = config(kill_type="multi_kill", stages=2)
    data.add(
        "experiment_runs",
        [(1, 1, 1, 0, single_kill), (2, 2, 1, 0, multi_kill), (3, 2, 2, 0, multi_kill)],
    )
    data.add("probes", make_placement_probes(0, "a"))
    data.add(
        "kill_records",
        [(1, "b", 0, 0, 5), (2, "a", 1, 0, 5), (2, "b", 2, 0, 5), (3, "a", 0, 0, 5)],
    )
    assert rows(kill_audit(spark, data.path).drop("kill_type")) == [
        (1, 1, 1, 0, 1, False),
        (2, 2, 2, 0, 0, True),
        (3, 2, 1, 1, 0, False),
    ]


def test_provisioning_requires_a_worker_and_a_standby_per_task(spark, data):
    data.add("experiment_runs", [(1, 1, 1, 0, config(parallelism=1, stages=1))])
    worker_lists = ["\n".join(hosts) for hosts in ("", "abcdef", "abb")]
    data.add(
        "probes",
        [
            (1, time, "workers", "j", worker_list)
            for time, worker_list in enumerate(worker_lists)
        ],
    )
    assert rows(provisioning_check(spark, data.path)) == [(1, 6, 6, 2, True)]


def test_soak_check_classifies_run_health(spark, data, out):
    states_by_run = {
        1: ["RUNNING", "FAILING"],
        2: ["RUNNING", "none"],
        3: ["none"],
        4: ["RUNNING"] * 10 + ["FAILED"],
    }
    for run_id, states in states_by_run.items():
        data.add(
            "probes",
            [
                (run_id, time, "status", "j", f"job ({state})\n")
                for time, state in enumerate(states)
            ],
        )
    data.add(
        "probes",
        [
            (4, time, "lines", "a", f"{count} a.out")
            for time, count in enumerate([0, 5, 5, 8])
        ],
    )
    assert rows(
        soak_check_job(spark, data.path, out),
        "run_id",
        "verdict",
        "poll_no",
        "active_ms",
    ) == [
        (1, "bad_state", 2, None),
        (2, "stopped", 2, None),
        (3, "crashed", 1, None),
        (4, "healthy", None, 3),
    ]
    assert rows(read_published(spark, out, "unhealthy"), "run_id") == [(1,), (2,), (3,)]
