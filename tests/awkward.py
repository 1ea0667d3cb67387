"""Small edge-case tables: ties, boundary values, pre-epoch timestamps, very large numbers, nulls and duplicates.

All data is synthetic, and much of the text is deliberately malformed.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.support import config

INT64_MAX = 2**63 - 1
# A sequence number whose random draw triggers a state rewrite even at the default probability.
STATE_REWRITE_SEQ = 8080
INPUT = "benchmark-input"
OUTPUT = "benchmark-output"

_CONFIGS = [
    config(stages=3, parallelism=2, keys_per_part=7, transactional="true", rate=4),
    config(
        stages=3,
        parallelism=2,
        keys_per_part=7,
        transactional="true",
        rate=4,
        system_name="rollback",
    ),
    config(
        operator_name="window",
        clock="event",
        window_ms=2500,
        slide_ms=1000,
        stages=2,
        keys_per_part=3,
        rate=7,
    ),
    config(
        operator_name="window",
        clock="ingestion",
        window_ms=3000,
        slide_ms=700,
        shuffle="false",
        rate=3,
    ),
    config(
        operator_name="window",
        clock="",
        window_ms=400,
        slide_ms=1000,
        state_bytes=5,
        keys_per_part=4,
        parallelism=2,
    ),
    config(stages=70, parallelism=3_000_000, keys_per_part=3_000_000_000_000, rate=-1),
    config(
        operator_name="window",
        clock="processing",
        graph_only="true",
        rate=2,
        shuffle="false",
        parallelism=4,
    ),
    config(graph_only="true", rate=3, parallelism=3, keys_per_part=5, stages=5),
    config(graph_only="true", rate=1, parallelism=2, keys_per_part=4, shuffle="false"),
    config(parallelism=" 2", access_share="1e-4", transactional="True", rate="+5"),
    config(checkpoint_ms=INT64_MAX + 1, stages=0, kill_type="", graph_only=""),
    "5;3;0;1000;2",
    "5;3;0;fast;",
    '5000;1000;2;2;1;0;1.0019;-0.25;true;10;job\twith "odd" \\N 100%+ text;kill\r\n;3;false',
    "5000;1000;2;2;1;0;1.;.5;true;10;;single;3;false",
    " ",
    "",
    None,
    config(
        graph_only="true",
        rate=5,
        operator_name="window",
        window_ms=2500,
        slide_ms=1000,
        stages=3,
        keys_per_part=4,
    ),
]
_BAD_INPUTS = [
    *(None, "", "12", " 1 2", "1  2", "1\t2", "1 2\n"),
    *("1 2.5", "1 n°2", "١ 2", f"1 {INT64_MAX + 1}", "- 2", "1 2x"),
]
_BAD_OUTPUTS = [
    None,
    "",
    "{}",
    '{"inputTS":5,"data":1',
    '{"inputTS":5,"data":1} and more',
    '{"inputTS":5,"data":1}]',
    '{"inputTS":5,"data":1},{"inputTS":6}',
    '[{"inputTS":5,"data":1}]',
    "{'inputTS':5,'data':1}",
    '{"inputts":5,"data":1}',
    '{"inputTS":null,"data":1}',
    '{"inputTS":5.5,"data":1}',
    '{"inputTS":"m5"}',
    '{"inputTS":"ms5}',
    '{"inputTS":5"}',
    '{"inputTS":05,"data":1,"key":1}',
    '{"inputTS":"5","data":"1"}',
    '{"inputTS":"MS0005","bids":2}',
    '{"inputTS":5,"data":99999999999999999999}',
    '{"inputTS":1000000000000000000,"data":1}',
    '{"trace":{"inputTS":5,"data":1}}',
]
_BAD_REPLIES = [
    None,
    "",
    "[]",
    "<p>busy</p>",
    '{"errors":["late"]}',
    '[{"id":"x","val',
    '[{"value":"1"}] extra',
]
_METRIC_VALUES = [
    '"1.5"',
    '"-2.9"',
    "12345678.9",
    "7",
    '"NaN"',
    '"1e3"',
    '" 4"',
    "null",
    '"0"',
    "true",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return the rows of every input table in random order, keyed by table name."""
    rng = random.Random(seed)
    inputs, outputs = _make_topics(rng)
    persons, auctions, bids = _make_auction_streams(rng)
    tables_to_duplicate = {
        "input_log": inputs,
        "output_log": outputs,
        "probes": _make_probes(rng),
        "messages": _make_messages(rng),
        "persons": persons,
        "auctions": auctions,
        "bids": bids,
        "events": _make_events(rng),
    }
    tables = {
        name: rows + rng.choices(rows, k=len(rows) // 5)
        for name, rows in tables_to_duplicate.items()
    } | {
        "experiment_runs": [
            (run_id, (run_id + 1) // 2, 1, -20_000, text)
            for run_id, text in enumerate(_CONFIGS, start=1)
        ],
        "kill_records": _make_kills(),
        "offset_polls": _make_polls(rng),
        "net_snapshots": _snapshots(rng),
        "log_lines": _make_log_lines(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _make_kills() -> list[tuple]:
    return [
        (1, "h1", 0, 0, 0),
        (1, None, 1, 1, 0),
        (1, "h2", 1, 0, 5000),
        (2, "h0", 0, 1, -10_000),
        (3, "h3", 1, 0, 10_000),
        (4, "h1", 7, 0, -500_000),
        (6, "h1", 0, 0, 500_000),
        (99, "a host with spaces", 0, 0, 0),
    ]


def _make_topics(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    inputs = [(20, 0, 0, 0, "nothing readable")]
    outputs = [(20, 0, 0, 0, None), (5, 9, 3, 0, None, 4, "commit")]
    seq_numbers = [*range(12), -1, -(2**63), INT64_MAX, 10**17]
    for run_id in range(1, 8):
        messages = [
            (rng.randrange(-20, 40) * 500, rng.choice(seq_numbers)) for _ in range(70)
        ]
        for partition in range(2):
            start_offset = rng.choice([0, 60, -70, 4_000_000_000])
            for offset in rng.sample(range(start_offset, start_offset + 75), 60):
                created_ms, seq = rng.choice(messages)
                valid_payload = rng.choice(
                    ["{} {}", "{} {}", "{:+} {:03} more words", "{} {} "]
                ).format(created_ms, seq)
                payload = (
                    rng.choice(_BAD_INPUTS) if rng.random() < 0.15 else valid_payload
                )
                inputs.append(
                    (
                        run_id,
                        partition,
                        offset,
                        created_ms + rng.randrange(-1, 4) * 500,
                        payload,
                    )
                )
            for offset in rng.sample(
                range(start_offset, start_offset + 220), 190 if run_id < 7 else 0
            ):
                outputs.append(
                    (
                        run_id,
                        partition,
                        offset,
                        *_make_output_row(rng, *rng.choice(messages), run_id < 3),
                    )
                )
    return inputs, outputs


def _make_output_row(
    rng: random.Random, created_ms: int, seq: int, transactional: bool
) -> tuple:
    appended_ms = created_ms + rng.choice([-500, 0, 333, 334, 1000, 2000, 3000, 30_000])
    txn_id = rng.choice([None, *range(12)]) if transactional else None
    draw = rng.random()
    if transactional and draw < 0.15:
        return (
            appended_ms,
            None,
            txn_id,
            rng.choice(["commit", "commit", "commit", "abort", "COMMIT"]),
        )
    if draw > 0.8:
        return appended_ms, rng.choice(_BAD_OUTPUTS), txn_id
    valid_payloads = [
        f'{{"inputTS":{created_ms},"data":{seq},"key":7}}',
        f'{{"inputTS":{created_ms},"data":{seq},"key":7}}',
        f'{{"inputTS":{created_ms},"d\\u0061ta":{seq}}}',
        json.dumps(
            {"note": "größe 測", "data": seq, "inputTS": created_ms},
            ensure_ascii=False,
            indent=1,
        ),
        f'{{"inputTS":"ms{abs(created_ms)}","auction":3}}',
    ]
    return (
        appended_ms,
        '{"inputTS":999999999999999999}' if draw > 0.79 else rng.choice(valid_payloads),
        txn_id,
    )


def _make_polls(rng: random.Random) -> list[tuple]:
    rows = [
        (7, OUTPUT, 0, 0, 5),
        (8, INPUT, 0, 0, 5),
        (8, INPUT, 0, 1000, 5),
        (99, OUTPUT, 3, 1, 1),
    ]
    for run_id in range(1, 7):
        for topic in (INPUT, OUTPUT):
            offsets = {0: 0, 2: 4_000_000_000, 11: 50}
            for time_ms in sorted(
                {
                    *rng.sample(range(-40_000, 120_000, 1000), 90),
                    *range(-999, 3000, 333),
                }
            ):
                for partition in offsets:
                    increment = rng.choice([0, 0, 0, 1, 3, 9, 10])
                    offsets[partition] = (
                        0 if rng.random() < 0.002 else offsets[partition] + increment
                    )
                    if rng.random() < 0.8:
                        rows.append(
                            (run_id, topic, partition, time_ms, offsets[partition])
                        )
    return rows


def _make_probes(rng: random.Random) -> list[tuple]:
    def make_entries(field: str, values: list[str]) -> list:
        return [
            rng.choice([{field: value}] * 6 + [{}, None, 3, {field: None}])
            for value in values
        ]

    def make_hosts(count: int) -> list[str]:
        return [f"h{rng.randrange(7)}" for _ in range(count)]

    def make_metric() -> str:
        return f'[{{"id":"m","value":{rng.choice(_METRIC_VALUES[:4] * 6 + _METRIC_VALUES)}}},{{"value":"9"}}]'

    sink_scope = "operator_id.v2.operator_subtask_index"
    latency_subjects = [
        f"latency.{sink_scope}.0.latency_mean",
        f"latency.{sink_scope}.0.latency_p99",
        f"latency.source_id.v0.{sink_scope}.0.latency_mean",
        f"latency.source_id.v0.source_subtask_index.12.{sink_scope}.001.latency_median",
        f"latency.source_subtask_index.3.{sink_scope}.1.latency_max",
        f"other.{sink_scope}.1.latency_mean",
        f"latency.{sink_scope}.1234567890.latency_mean",
        "v0/0",
    ]
    job_listings = ["j : job (RUNNING)\n"] * 12 + [
        "(ALL) jobs\nj (FAILING)\nk (RUNNING)",
        "(none)\n",
        "j (RUNNING) ",
    ]
    padding_formats = ["{}", " {}\t", "{}\r\n"]
    rows = []
    for run_id in range(1, 10):
        for time_ms in range(-15_000, 45_000, 5000):
            responses = {
                ("job", "j1"): json.dumps(
                    {"vertices": make_entries("id", ["v0", "v1", "v0"])}
                ),
                ("job", "j2"): json.dumps({"vertices": make_entries("id", ["v1"])}),
                ("hosts", "v0"): json.dumps(
                    {
                        "taskmanagers": make_entries(
                            "host", [f"{name}:61:21" for name in make_hosts(2)]
                        )
                    }
                ),
                ("hosts", "v1"): json.dumps(
                    {"taskmanagers": make_entries("host", make_hosts(2))}
                ),
                ("workers", "j1"): "\n".join(
                    rng.choice(padding_formats).format(name) for name in make_hosts(4)
                ),
                ("status", "j1"): rng.choice(job_listings),
                **{
                    ("lines", name): f"{rng.choice([0, 5, 5, 8])} logs/{name}.out"
                    for name in ("h1", "h0")
                },
                **{
                    ("rate", subject): make_metric()
                    for subject in ("v0/0", "v0/1", "v.0/x")
                },
                **{("latency", subject): make_metric() for subject in latency_subjects},
            }
            for probe_key, response in responses.items():
                if rng.random() < 0.9:
                    rows.append(
                        (
                            run_id,
                            time_ms,
                            *probe_key,
                            (
                                rng.choice(_BAD_REPLIES)
                                if rng.random() < 0.1
                                else response
                            ),
                        )
                    )
    return rows


def _snapshots(rng: random.Random) -> list[tuple]:
    template = "head\n veth0: 1 0 0 0 0 0 0 0 1\n\t eth0:  {} 0 0 0 0 0 0 0\t{}\n eth0: 9 0 0 0 0 0 0 0 9 0\n"
    malformed = [
        None,
        "",
        "eth0:5 0 0 0 0 0 0 0 0 5",
        "eth0: 5 0 0\n0 0 0 0 0 5",
        "eth0: 5 0 0 0 0 0 0 0 -5",
    ]
    malformed.append("eth0:\n" + template)
    return [
        (
            run_id,
            f"h{host}",
            time_ms,
            rng.choice(
                [template.format(*rng.choices([0, 7, 7, 90, 10**15], k=2))] * 12
                + malformed
            ),
        )
        for run_id in range(1, 5)
        for host in range(7)
        for time_ms in rng.sample(range(-9000, 9000, 700), 8)
    ]


def _make_log_lines(rng: random.Random) -> list[tuple]:
    def make_log_line() -> str:
        logged_at = datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
            seconds=5 * rng.randrange(-3, 5)
        )
        timestamp = logged_at.strftime("%Y-%m-%d %H:%M:%S,") + rng.choice(
            ["000", "000", "007"]
        )
        task = rng.choice(["Map (1/2)", "Window - latest (2/2)"])
        checkpoint_id = rng.randrange(12)
        messages = [
            f"{task} switched from RUNNING to FAILED.",
            f"{task} switched from DEPLOYING to FAILED. ",
            f"{task} switched from STANDBY to RUNNING.",
            f"{task} switched from running to FAILED.",
            f"Checkpoint {checkpoint_id} started.",
            f"Checkpoint {checkpoint_id} started. ",
            f"Checkpoint 0{checkpoint_id} completed ({checkpoint_id}00 bytes).",
            f"Checkpoint {checkpoint_id} abandoned.",
            "",
        ]
        full_line = f"{timestamp} {rng.choice(['INFO ', 'WARN ', 'ERROR', 'warn'])} rig  - {rng.choice(messages)}"
        malformed = [
            "",
            "\tat größe",
            timestamp,
            f"{timestamp} WARN",
            "2024-02-30" + full_line[10:],
            "x- RUNNING to FAILED.",
        ]
        return rng.choice([full_line] * 14 + malformed)

    def make_commit_line() -> str:
        group = rng.choice(
            ["benchmark-group-a", "benchmark-group-b", "Benchmark-group", "other"]
        )
        key = f"[{group},{INPUT},{rng.choice([0, 0, 1, 2, 'x'])}]::"
        offset = rng.choice([0, 30, 70, 4_000_000_030])
        commit_ms = rng.choice([0, 0, 1000, 5000, 10_000, 50_000])
        value = f"[OffsetMetadata[{offset},NO_METADATA],CommitTime {commit_ms},ExpirationTime 1]"
        return (
            rng.choice(["", " "])
            + key
            + rng.choice([value] * 6 + ["NULL", "NULL again", "null", value[:25]])
        )

    files = {}
    for run_id in range(1, 5):
        files |= {
            (run_id, name): [make_log_line() for _ in range(90)]
            for name in ("master", "h1.log", "h1.LOG")
        }
        files |= {
            (run_id, f"h{size}.out"): [str(line % 3 or "") for line in range(size)]
            for size in (31, 32, 36, 45)
        }
        files[run_id, "commits"] = [make_commit_line() for _ in range(120)]
    return [
        (*file_key, 1 + index**2, line)
        for file_key, lines in files.items()
        for index, line in enumerate(lines)
    ]


def _make_messages(rng: random.Random) -> list[tuple]:
    keys = [803] * 5 + [-1, 999, 400_803, 0, -(2**63), INT64_MAX]
    seq_numbers = [STATE_REWRITE_SEQ, -5, *range(9)]
    rows = []
    for _ in range(400):
        created_ms = rng.randrange(-30, 30) * 100 + rng.choice([0, 0, 1, 99])
        arrived_ms = created_ms + rng.choice([0, 0, 1, -7, 200, 1000, 6000])
        rows.append(
            (
                rng.choice(seq_numbers),
                created_ms,
                rng.choice(keys),
                rng.randrange(3),
                arrived_ms,
            )
        )
    return rows


def _make_auction_streams(
    rng: random.Random,
) -> tuple[list[tuple], list[tuple], list[tuple]]:
    def make_timestamp() -> int:
        return rng.randrange(-3, 4) * 5_000_000 + rng.choice([0, 0, -1, 1])

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.15 else value

    states = ["OR", "ID", "CA", "ca", " OR", "", "WA"]
    persons = [
        (
            n,
            maybe_null(f"Zoë {n}"),
            None,
            maybe_null("Town"),
            maybe_null(rng.choice(states)),
            make_timestamp(),
        )
        for n in range(20)
    ]
    auctions = [
        (
            n,
            maybe_null(rng.randrange(23)),
            maybe_null(10 + n % 2),
            "lot",
            None,
            maybe_null(5),
            9,
            make_timestamp(),
            maybe_null(make_timestamp()),
        )
        for n in range(80)
    ]
    bids = [
        (
            rng.randrange(85),
            maybe_null(1),
            maybe_null(rng.randrange(6)),
            make_timestamp(),
        )
        for _ in range(400)
    ]
    return persons, auctions, bids


def _make_events(rng: random.Random) -> list[tuple]:
    timestamps = [
        None,
        *(
            hours * 3_600_000_000 + delta
            for hours in range(24, 120, 4)
            for delta in (0, -1)
        ),
    ]
    event_types = [
        None,
        "view",
        "view",
        "click",
        "click",
        "signup",
        "purchase",
        "error",
        "View",
    ]
    values = [None, float("nan"), float("inf"), -2.5, 1.0, 1.0, 40.0]
    return [
        tuple(
            map(
                rng.choice,
                (range(150), timestamps, [None, *range(6)], event_types, values),
            )
        )
        for _ in range(400)
    ]
