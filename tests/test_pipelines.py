"""Tests for the configurable pipeline job and its sources and sinks."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from streamlens import storage
from streamlens.jobs.latency.reports import tick_sample
from streamlens.jobs.pipelines.experiment import run_and_measure_job
from streamlens.jobs.pipelines.load import (
    generated_load_job,
    producer_feed_job,
    sequence_source,
)
from streamlens.jobs.pipelines.topic_jobs import (
    configured_job,
    keyed_map_job,
    keyed_window_job,
    processing_time_window_job,
)
from streamlens.operators.delivery import (
    reconcile_partitions,
    summarise_partition_deliveries,
)
from streamlens.operators.latency import compute_append_latencies
from streamlens.operators.windows import SlidingWindow
from streamlens.plans.feed import FEED_SCHEMA, summarise_feed_by_second, stream_feed
from streamlens.plans.pipeline import Pipeline, PipelineJob
from streamlens.session import continuous_mode
from streamlens.sinks.folder import JobFolder
from streamlens.sinks.streams import DISCARDED, noop_sink
from streamlens.sinks.tables import VersionedFolder
from streamlens.sinks.topic import StoredTopic
from streamlens.sources import kafka
from streamlens.sources.generators import rate_source
from streamlens.sources.tables import SCHEMAS, read_table, stream_table
from streamlens.streaming.runner import run_to_files, start
from streamlens.streaming.seen_offsets import deduplicate_by_offset
from tests.support import (
    config,
    read_all_versions,
    create_df,
    read_published,
    record,
    read_report_lines,
    rows,
    rows_moved,
    reference_rekey,
)


def topic(*payloads, first_offset=0):
    return [
        (1, 0, offset, 0, payload)
        for offset, payload in enumerate(payloads, start=first_offset)
    ]


@pytest.mark.parametrize(
    ("depth", "expected"), [(1, [752, 241, 730, 219]), (2, [419, 906, 393, 880])]
)
def test_each_keyed_stage_rekeys_messages(spark, data, out, depth, expected):
    data.add("input_log", topic("9 0", "9 1", "9 2", "9 3"))
    output_rows = rows(
        keyed_map_job(spark, data.path, out, depth=depth), "log_offset", "payload"
    )
    assert output_rows == [
        (seq, f'{{"inputTS":9,"data":{seq},"key":{key}}}')
        for seq, key in enumerate(expected)
    ]


def test_stages_persist_state_and_quarantine_malformed_rows_once(spark, data, out):
    job = PipelineJob(
        Pipeline(depth=2, rewrite_probability=1), JobFolder(spark, out, "test")
    )
    for payloads in (["5 0", "5,1"], ["5 0", "5,1", "6 1000"]):
        data.add("input_log", topic(*payloads))
        job.run(stream_table(spark, data.path, "input_log"))
    assert rows(job.key_state()) == [(1, 1, 803, 2, 2), (1, 2, 752, 2, 2)]
    assert rows(job.rejects()) == [(1, 0, 1, "5,1")]


def test_windows_stay_open_until_end_of_input_and_are_written_once(spark, data, out):
    data.add("input_log", topic("900 0"))
    keyed_window_job(spark, data.path, out, slide_ms=1000, end_of_input=False)
    assert not Path(out, "windows").exists()

    data.add("input_log", topic("100 1000", first_offset=1))
    for _ in range(2):
        keyed_window_job(spark, data.path, out, slide_ms=1000)
    assert rows(read_all_versions(spark, out, "windows"), "n", "payload") == [
        (2, '{"inputTS":900,"data":0,"key":419}')
    ]


def test_window_job_reads_and_shuffles_hot_key_messages_once(spark, data, out):
    data.add("input_log", topic(*["5 0"] * 20_000))
    with rows_moved(spark) as metrics:
        assert rows(keyed_window_job(spark, data.path, out, slide_ms=1000), "n") == [
            (20_000,)
        ]
    assert 20_000 <= metrics["read"] < 20_200 and metrics["shuffled"] < 20_200


def test_deduplicated_batch_is_materialised_before_handler_reads_it(
    spark, configure, out
):
    def process_batch(batch_df, _):
        with rows_moved(spark) as metrics:
            row_count = len(rows(batch_df))
        batch_stats.append((row_count, metrics["shuffled"]))

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    batch_stats = []
    write_batch = deduplicate_by_offset(JobFolder(spark, out, "test"), process_batch)
    for version, size in enumerate((100, 250, 0)):
        write_batch(
            create_df(spark, SCHEMAS["input_log"], topic(*["5 0"] * size) * 2), version
        )
    assert batch_stats == [(100, 0), (150, 0), (0, 0)]


def test_window_job_drops_only_exact_duplicates_within_batch(spark, data, out):
    same_offset_rows = [(1, 0, 0, 0, "5 0"), (1, 0, 0, 0, "6 0"), (1, 0, 0, 1, "6 0")]
    rows_with_nulls = [
        (1, None, 0, 0, "5 0"),
        (1, 0, None, 0, "5 0"),
        (1, 0, -1, None, "5 0"),
        (None, 0, 0, 0, "5 0"),
    ]
    malformed_rows = topic(None, "", first_offset=63)
    data.add("input_log", [*same_offset_rows, *rows_with_nulls, *malformed_rows] * 2)
    assert rows(
        keyed_window_job(spark, data.path, out, slide_ms=1000), "run_id", "n"
    ) == [(1, 6), (None, 1)]

    # Deduplication across batches is by offset, so the row with a null offset is counted again.
    data.add("input_log", [*rows_with_nulls, *malformed_rows, (1, 0, 1, 0, "7 0")] * 2)
    assert rows(
        keyed_window_job(spark, data.path, out, slide_ms=1000), "run_id", "n"
    ) == [(1, 8), (None, 1)]
    assert rows(
        spark.read.parquet(f"{out}/quarantine"), "log_offset", "raw_payload"
    ) == [(63, None), (64, "")]


def test_processing_time_windows_are_unchanged_after_restart(spark, data, out):
    started_ms = time.time() * 1000
    data.add("input_log", topic("1 0", "2 1000", "3 1"))
    initial_rows = rows(
        processing_time_window_job(spark, data.path, out, end_of_input=False)
    )
    data.add("input_log", topic("4 2", first_offset=3))
    resumed_df = processing_time_window_job(spark, data.path, out)

    assert set(initial_rows) < set(rows(resumed_df))
    assert (
        rows(resumed_df, "msg_key", "n", "seq")
        == [(169, 1, 2)] * 10 + [(803, 2, 1000)] * 10 + [(986, 1, 1)] * 10
    )
    assert all(
        started_ms - 1001 < start_ms <= time.time() * 1000
        for (start_ms,) in rows(resumed_df, "window_start_ms")
    )


def test_running_job_writes_processing_time_windows_as_they_close(spark, data, out):
    def count_written_windows():
        return (
            read_all_versions(spark, out, "windows").count()
            if list(Path(out).glob("windows/*/version=*"))
            else 0
        )

    data.add("input_log", topic("1 0", "2 1000"))
    with ThreadPoolExecutor() as pool, continuous_mode(spark, 200):
        future = pool.submit(processing_time_window_job, spark, data.path, out)
        deadline = time.monotonic() + 120
        while (
            count_written_windows() < 10
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
        (query,) = spark.streams.active
        count_before_stop = count_written_windows()
        query.stop()
        assert rows(future.result(), "msg_key", "n") == [(803, 2)] * 10
    assert count_before_stop == count_written_windows() == 10


def test_interrupted_experiment_delivers_exactly_once(spark, data, out):
    started_s = time.time()
    payloads = ["60 0", "80 0", "oops", "70 1", "90 2"]
    data.add(
        "input_log",
        [
            (1, 0, offset, 100, payload)
            for offset, payload in enumerate(payloads, start=70)
        ]
        * 2,
    )
    ((*counts, delay, latency),) = rows(run_and_measure_job(spark, data.path, out))
    assert counts == [1, 0, 4, 4, 4, 0, 0, 752 + 752 + 241 + 730]
    assert 0 <= delay <= 1000 * (time.time() - started_s) and latency == pytest.approx(
        delay + 25
    )

    output_df = spark.read.parquet(f"{out}/output_log.parquet")
    assert rows(output_df, "log_offset", "version") == [(0, 0), (1, 0), (2, 1), (3, 1)]
    assert rows(spark.read.parquet(f"{out}/quarantine"), "raw_payload") == [("oops",)]
    assert read_report_lines(f"{out}/latency", "run_id=1")[1][0] == "60"
    assert read_report_lines(f"{out}/throughput", "run_id=1")[0] == [
        "TIME",
        "THROUGHPUT",
        "PART-0",
    ]
    assert rows(tick_sample(spark, out), "input_ts")[0] == (60,)


def test_experiment_does_not_rescan_or_rejoin_messages_per_output(
    spark, configure, data, out
):
    configure({"spark.sql.autoBroadcastJoinThreshold": 2000})
    data.add("input_log", topic(*(f"5 {seq}" for seq in range(20_000))))
    with rows_moved(spark) as metrics:
        assert rows(
            run_and_measure_job(spark, data.path, out, keyspace=10), "sent", "lost"
        ) == [(20_000, 0)]
    # Across both attempts, the audit and the reports, each message is read 7 times and shuffled 6.5 times.
    assert 20_000 < metrics["read"] < 7.5 * 20_000 and metrics["shuffled"] < 7 * 20_000


def test_experiment_reports_partitions_with_null_id_or_no_parseable_records(
    spark, data, out
):
    edge_case_rows = [
        (1, 1, 0, 100, "-5 1"),
        (2, None, 0, 100, "60 0"),
        (2, None, 1, 100, "70 1"),
        (3, 0, 0, 100, None),
    ]
    data.add(
        "input_log",
        [
            (1, 0, 0, 100, "60 0"),
            (1, 0, None, 100, "61 2"),
            *edge_case_rows,
            *edge_case_rows,
        ],
    )
    totals = rows(
        run_and_measure_job(spark, data.path, out),
        "run_id",
        "part_no",
        "sent",
        "high_offset",
        "lost",
    )
    assert totals == [(1, 0, 2, 1, 1), (1, 1, 1, 1, 0), (2, None, 2, 2, 0)]
    assert read_report_lines(f"{out}/throughput", "run_id=1")[0] == [
        "TIME",
        "THROUGHPUT",
        "PART-0",
        "PART-1",
    ]
    assert [line[-1] for line in read_report_lines(f"{out}/latency", "run_id=1")] == [
        "LATENCY-1"
    ]


def test_topic_offsets_stay_unique_after_nulls_duplicates_or_failed_append(
    spark, monkeypatch, out
):
    def commit_then_fail(*args, commit=storage.rename):
        commit(*args)
        raise OSError("planned death")

    stored_topic = StoredTopic(JobFolder(spark, out, "test"), "topic")
    records_df = create_df(
        spark,
        SCHEMAS["input_log"],
        [(1, 0, 7), (1, 0, 7), (1, 0, None), (1, None, 3), (2, 0, None)],
    )
    stored_topic.append(records_df.limit(0), 0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="planned death"):
        patch.setattr(storage, "rename", commit_then_fail)
        stored_topic.append(records_df, 1)
    for version in (1, 1, 2):
        stored_topic.append(records_df, version)
    assert rows(stored_topic.read(), "part_no", "log_offset") == [
        (0, 1),
        (0, 2),
        (0, 4),
        (0, 5),
        (None, 0),
        (None, 1),
    ]


def test_reconciliation_detects_lost_and_duplicate_records(spark, data):
    data.add("input_log", topic("1 1", "2 2"))
    data.add("output_log", [(1, 0, offset, 9, record(1, 1)) for offset in range(3)])
    reconciled_df = reconcile_partitions(
        *(read_table(spark, data.path, name) for name in ("input_log", "output_log"))
    )
    assert rows(summarise_partition_deliveries(reconciled_df)) == [
        (1, 0, 2, 3, 3, 1, 2, 0, None, 8.0)
    ]


def test_unkeyed_stages_maintain_slot_state_and_compute_stage_values(spark, data, out):
    pipeline = Pipeline(
        depth=2,
        keyed=False,
        slots=10,
        random=True,
        timed=True,
        function=lambda now: -now,
    )
    job = PipelineJob(pipeline, JobFolder(spark, out, "test"))
    data.add("input_log", topic("5 0", "6 1000"))
    job.run(stream_table(spark, data.path, "input_log"))
    assert rows(job.slot_state()) == [(1, 0, 1, 3, 2, 0), (1, 0, 2, 3, 2, 0)]
    stage_values = rows(
        spark.read.parquet(f"{out}/stage_values"), "random_no", "now_ms", "derived"
    )
    assert len({random_no for random_no, _, _ in stage_values}) == 4 and all(
        now == -derived for _, now, derived in stage_values
    )


def test_keyspace_exceeding_64_bits_generates_null_only_for_overflowing_keys(
    spark, data, out
):
    large_keyspace_config = {
        "graph_only": "true",
        "rate": 3,
        "parallelism": 3,
        "keys_per_part": 2**62,
    }
    data.add(
        "experiment_runs",
        [
            (1, 1, 1, 0, config(**large_keyspace_config)),
            (2, 1, 1, 0, config(**large_keyspace_config, shuffle="false")),
        ],
    )
    keys = [
        key
        for _, _, key in rows(
            sequence_source(spark, data.path, seconds=1), "run_id", "seq", "msg_key"
        )
    ]
    assert keys == [116803, 219986, 323169, 0, 2**62 + 1, None]
    key_sums = [
        key_sum for *_, key_sum in rows(generated_load_job(spark, data.path, seconds=1))
    ]
    assert key_sums == [
        *(reference_rekey(seq, 3 * 2**62, times=2) for seq in range(3)),
        *keys[3:],
    ]


def test_window_job_handles_extreme_event_times(spark, data, out):
    data.add("input_log", topic(f"{-(2**63)} 0", f"{2**63 - 1} 0"))
    window_starts = rows(
        keyed_window_job(spark, data.path, out, slide_ms=1000), "window_start_ms"
    )
    assert window_starts == [(2**63 // 1000 * 1000,), (None,)]


def test_checkpoint_cannot_be_resumed_with_different_pipeline_config(spark, data, out):
    keyed_map_job(spark, data.path, out, depth=2)
    with pytest.raises(ValueError, match="depth=2.*cannot be resumed.*depth=3"):
        keyed_map_job(spark, data.path, out, depth=3)


def test_pipeline_rejects_zero_depth():
    with pytest.raises(ValueError, match="at least one stage"):
        Pipeline(depth=0)


def test_configured_job_reports_runs_with_invalid_configs(spark, data, out):
    invalid_configs = [
        None,
        config(stages=0),
        config(operator_name="sum"),
        config(operator_name="window"),
    ]
    run_configs = [config(stages=3), *invalid_configs]
    data.add(
        "experiment_runs",
        [
            (run_id, run_id, 1, 0, run_config)
            for run_id, run_config in enumerate(run_configs, start=1)
        ],
    )
    data.add("input_log", [*topic("7 0", "seven"), (3, 0, 0, 0, "7 0")])
    assert rows(configured_job(spark, data.path, out)) == [
        (1, None, reference_rekey(0, times=4), 7, 0, 1)
    ]
    assert rows(read_published(spark, out, "not_started"), "run_id", "problem") == [
        (2, "not a description of the configurable job"),
        (3, "stages is not a positive integer"),
        (4, "the operator is neither map nor window"),
        (5, "processing-time windows cannot be replayed"),
    ]
    assert rows(read_published(spark, out, "quarantine")) == [(1, 0, 1, "seven")]
    assert Path(out, "output", "version=0", "run_id=1").is_dir()


def test_generated_messages_are_assigned_to_subtasks_round_robin(spark, data, out):
    run_config = config(
        graph_only="true", shuffle="false", parallelism=2, keys_per_part=4, rate=3
    )
    data.add("experiment_runs", [(1, 1, 1, 5000, run_config)])
    assert rows(
        sequence_source(spark, data.path, seconds=2), "input_ts", "subtask", "msg_key"
    ) == [
        (5000, 0, 0),
        (5333, 1, 5),
        (5666, 0, 2),
        (6000, 1, 7),
        (6333, 0, 0),
        (6666, 1, 5),
    ]
    assert rows(generated_load_job(spark, data.path, out, seconds=2)) == [
        (1, 0, 3, 2, 2),
        (1, 1, 3, 2, 17),
    ]
    ((record_count, throughput),) = rows(
        read_published(spark, out, "speed"), "records", "records_per_second"
    )
    assert record_count == 6 and throughput > 0


def test_feed_resumes_after_restart_and_can_be_used_as_pipeline_source(
    spark, data, out
):
    data.add("experiment_runs", [(1, 1, 1, 0, config(rate=9))])
    producer_feed_job(spark, data.path, out, seconds=2)
    data.add("experiment_runs", [(2, 2, 1, 0, config(rate=4))])
    summary_df = producer_feed_job(spark, data.path, out, seconds=5, step_seconds=3)
    assert (1, 3, 2, 2, "2000 19", "2500 23") in rows(summary_df)

    feed = VersionedFolder(spark, f"{out}/feed")
    run_seq_pairs = sorted(
        (run_id, int(payload.split()[1]))
        for run_id, payload in rows(feed.read(FEED_SCHEMA), "run_id", "payload")
    )
    assert run_seq_pairs == [(1, seq) for seq in range(40)] + [
        (2, seq) for seq in range(20)
    ]
    assert (
        PipelineJob(Pipeline(), JobFolder(spark, f"{out}-job", "test"))
        .run(stream_feed(feed))
        .count()
        == 60
    )


def test_feed_files_use_under_three_bytes_per_record(spark, data, out):
    data.add("experiment_runs", [(1, 1, 1, 1_600_000_000_123, config(rate=1000))])
    assert (
        sum(n for (n,) in rows(producer_feed_job(spark, data.path, out), "n"))
        == 150_000
    )
    assert (
        sum(file.stat().st_size for file in Path(out, "feed").rglob("*.parquet"))
        < 3 * 150_000
    )


def test_unordered_feed_is_summarised_without_sorting(spark, capsys):
    offsets = [i * 37 % 100 for i in range(100)]
    records = [
        (run_id, 2, n, 0, f"{-n} {n % 7}" if n else "8", n // 50)
        for n in offsets
        for run_id in (1, None)
    ]
    summary_df = summarise_feed_by_second(create_df(spark, FEED_SCHEMA, records))
    summary_df.explain()
    assert "Sort" not in capsys.readouterr().out
    expected_per_second = [(0, 50, "8", "-49 0"), (1, 50, "-50 1", "-99 1")]
    assert rows(summary_df) == [
        (run_id, 2, *stats) for run_id in (1, None) for stats in expected_per_second
    ]


def test_unthrottled_rate_source_continues_sequence_after_restart(spark, out):
    source_df = rate_source(
        spark, None, parallelism=2, keys_per_part=10, rows_per_batch=50
    )
    messages_df = Pipeline(depth=2, keyspace=20).endless(source_df)
    for _ in range(2):
        output_df = run_to_files(JobFolder(spark, out, "test"), "messages", messages_df)
    assert rows(output_df, "seq", "subtask", "msg_key") == [
        (seq, seq % 2, reference_rekey(seq, 20, 3)) for seq in range(100)
    ]


@pytest.mark.parametrize(
    ("keyed", "expected"),
    [(True, [(1, 3, 5), (2, 2, 752)]), (False, [(3, 3, reference_rekey(5))])],
)
def test_unbounded_window_job_emits_windows_as_watermark_advances(
    spark, data, out, keyed, expected
):
    data.add(
        "messages",
        [
            (1, 100, 803, 0, 0),
            (2, 200, 803, 0, 0),
            (3, 300, 5, 0, 0),
            (4, 1001, 5, 0, 0),
        ],
    )
    windows_df = Pipeline(keyed=keyed, window=SlidingWindow(1000, 1000)).endless(
        stream_table(spark, data.path, "messages")
    )
    assert (
        rows(
            run_to_files(JobFolder(spark, out, "test"), "windows", windows_df),
            "n",
            "seq",
            "msg_key",
        )
        == expected
    )


def test_rate_limited_source_writes_to_noop_sink_until_stopped(spark, out):
    query = start(
        JobFolder(spark, out, "test"),
        "load",
        noop_sink(rate_source(spark, 200)),
        interval_ms=100,
    )
    try:
        deadline, discarded_count = time.monotonic() + 60, 0
        while discarded_count == 0 and time.monotonic() < deadline:
            query.awaitTermination(0.2)
            discarded_count = sum(
                progress.observedMetrics[DISCARDED].rows
                for progress in query.recentProgress
            )
    finally:
        query.stop()
    assert discarded_count > 0 and discarded_count % 200 == 0


def test_starting_stream_does_not_modify_session_conf(spark, data, out):
    original_conf = dict(spark.conf.getAll)
    keyed_map_job(spark, data.path, out)
    assert dict(spark.conf.getAll) == original_conf


def test_kafka_records_are_converted_to_topic_dump_schema(spark):
    append_time = datetime.fromtimestamp(1.04, UTC)
    schema = "value binary, partition int, offset long, timestamp timestamp"
    records_df = spark.createDataFrame(
        [(b'{"inputTS":1000}', 2, 7, append_time)], schema
    )
    assert rows(
        compute_append_latencies(kafka.to_topic_dump(records_df, run_id=5))
    ) == [(5, 2, 7, 40)]


def test_kafka_options():
    options = kafka.build_reader_options(
        "broker:9092", "benchmark-output", start="latest", committed=False
    )
    assert (options["startingOffsets"], options["kafka.isolation.level"]) == (
        "latest",
        "read_uncommitted",
    )
    with pytest.raises(ValueError, match="earliest"):
        kafka.build_reader_options("broker:9092", "benchmark-output", start="middle")


def test_missing_table_raises_analysis_exception(spark, tmp_path, out):
    with pytest.raises(AnalysisException, match="input_log.parquet"):
        keyed_map_job(spark, str(tmp_path), out)
