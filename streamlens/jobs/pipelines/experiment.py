"""End-to-end recovery experiment that runs the pipeline on the input topic and measures its output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from streamlens.operators.delivery import (
    reconcile_partitions,
    summarise_partition_deliveries,
)
from streamlens.operators.latency import pivot_samples_by_partition, sample_by_tick
from streamlens.operators.throughput import build_throughput_table
from streamlens.operators.topics import (
    decode_output,
    compute_high_offsets_by_tick,
    filter_decoded_rows,
    collect_run_partitions,
)
from streamlens.plans.pipeline import Pipeline, PipelineJob
from streamlens.session import DEFAULT_INTERVAL_MS, continuous_mode
from streamlens.sinks.folder import JobFolder
from streamlens.sinks.reports import publish_latency_report, publish_throughput_report
from streamlens.sources.tables import read_table, stream_table
from streamlens.storage import materialise
from streamlens.streaming.runner import run_concurrently


def run_and_measure_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    depth: int = 1,
    keyspace: int = 1000,
    keyed: bool = True,
    random: bool = False,
    timed: bool = False,
    function: Callable[[Column], Column] | None = None,
    continuous: bool = False,
    interval_ms: int = DEFAULT_INTERVAL_MS,
) -> DataFrame:
    """Stream the input through the map job, interrupt and resume it, then audit and measure its output topic.

    The topic is written to ``output_log.parquet``, so the job folder can be the ``data_dir`` of any measurement job.
    An output record's append time is its input message's append time plus the wall-clock time between read and
    write, so the interruption shows up as latency. Returns the sent, delivered, lost and duplicated counts and the
    mean delay and latency per partition. Also writes ``faults``, ``quarantine``, and a ``latency`` and a
    ``throughput`` report per run.

    Stages use keyed state if ``keyed`` is true, and otherwise forward messages and use slot state. See ``Pipeline``
    for ``random``, ``timed`` and ``function``. A ``continuous`` job checkpoints every ``interval_ms`` and is
    measured after it is stopped.
    """
    slots = None if keyed else keyspace
    pipeline = Pipeline(
        depth,
        keyspace,
        keyed,
        slots=slots,
        random=random,
        timed=timed,
        function=function,
        topic=True,
    )
    folder = JobFolder.resumable(spark, out_dir, "run_and_measure", **vars(pipeline))
    job = PipelineJob(pipeline, folder)
    input_log = stream_table(spark, data_dir, "input_log")
    job.interrupt(input_log)
    with continuous_mode(spark, interval_ms if continuous else None):
        output_log = job.run(input_log)

    reconciled = materialise(
        reconcile_partitions(read_table(spark, data_dir, "input_log"), output_log)
    )
    faults = reconciled.filter(isnotnull("seq")).select(
        "run_id", "part_no", "input_ts", "seq", "sent", "delivered"
    )
    # The topic has no transaction markers and sampling keeps all unreadable records, so the sample covers every partition.
    sampled = materialise(sample_by_tick(decode_output(output_log), ticks_per_second=3))
    decoded_samples = filter_decoded_rows(sampled)
    partitions = materialise(collect_run_partitions(sampled))
    polls = compute_high_offsets_by_tick(output_log, tick_ms=1000).withColumnRenamed(
        "tick_ms", "time_ms"
    )
    publish_tasks = [
        partial(folder.publish, "faults", faults),
        partial(
            publish_latency_report,
            folder.subfolder("latency"),
            pivot_samples_by_partition(decoded_samples, partitions),
            partitions,
        ),
        partial(
            publish_throughput_report,
            folder.subfolder("throughput"),
            build_throughput_table(polls),
            partitions,
        ),
    ]
    run_concurrently(spark, publish_tasks)
    return summarise_partition_deliveries(reconciled)
