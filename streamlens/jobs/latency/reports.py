"""Batch jobs that sample latency and produce tables and per-run report files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from streamlens.operators.latency import (
    compute_append_latencies,
    sample_committed_latencies,
    compute_committed_strides,
    pivot_samples_by_partition,
    compute_steady_state_latency,
    sample_by_stride,
    sample_by_tick,
)
from streamlens.operators.topics import (
    OFFSET_KEY,
    decode_output,
    get_first_offsets,
    filter_decoded_rows,
    collect_run_partitions,
    unreadable,
)
from streamlens.sinks.folder import JobFolder
from streamlens.sinks.reports import publish_latency_report
from streamlens.sources.tables import read_table
from streamlens.storage import materialise


def tick_sample(
    spark: SparkSession, data_dir: str, *, ticks_per_second: int = 3
) -> DataFrame:
    """Sample latency by time, taking the first record of each output partition in every tick."""
    return filter_decoded_rows(
        sample_by_tick(
            decode_output(read_table(spark, data_dir, "output_log")), ticks_per_second
        )
    )


def stride_sample(
    spark: SparkSession, data_dir: str, *, resolution: int = 201
) -> DataFrame:
    """Sample latency by offset, skipping ``resolution`` offsets before each sample in every output partition."""
    output_log = read_table(spark, data_dir, "output_log")
    sampled = sample_by_stride(
        output_log,
        get_first_offsets(output_log).withColumn("resolution", lit(resolution)),
    )
    return compute_append_latencies(sampled, "input_ts", "append_ms").select(
        *OFFSET_KEY, "input_ts", "append_ms", "latency_ms"
    )


def latency_report_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ticks_per_second: int = 3
) -> DataFrame:
    """Report each run's append latency, sampled ``ticks_per_second`` times per second and pivoted by partition.

    Writes one tab-separated ``report`` per run, and unreadable payloads to ``quarantine``.
    """
    folder = JobFolder(spark, out_dir, "latency_report")
    output_log = read_table(spark, data_dir, "output_log")
    sampled = materialise(sample_by_tick(decode_output(output_log), ticks_per_second))
    folder.publish("quarantine", unreadable(sampled))
    partitions = collect_run_partitions(output_log)
    return publish_latency_report(
        folder,
        pivot_samples_by_partition(filter_decoded_rows(sampled), partitions),
        partitions,
    )


def committed_latency_report_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the read-committed latency of transactional runs, using stride sampling.

    Writes one tab-separated ``report`` per run, and unreadable payloads to ``quarantine``.
    """
    folder = JobFolder(spark, out_dir, "committed_latency_report")
    output_log = read_table(spark, data_dir, "output_log")
    strides = compute_committed_strides(read_table(spark, data_dir, "experiment_runs"))
    samples = materialise(sample_committed_latencies(output_log, strides))
    folder.publish("quarantine", unreadable(decode_output(output_log)))
    partitions = collect_run_partitions(output_log).join(strides, "run_id", "left_semi")
    return publish_latency_report(
        folder, pivot_samples_by_partition(samples, partitions), partitions
    )


def steady_state_latency(
    spark: SparkSession,
    data_dir: str,
    *,
    ticks_per_second: int = 3,
    warm_up: int = 8,
    cool_down: int = 9
) -> DataFrame:
    """Return each output partition's mean sampled latency, excluding warm-up and cool-down samples."""
    return compute_steady_state_latency(
        tick_sample(spark, data_dir, ticks_per_second=ticks_per_second),
        warm_up,
        cool_down,
    )
