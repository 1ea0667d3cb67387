"""Jobs that measure the mean, sustainable and peak throughput of runs and configurations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators.joins import null_safe_join
from streamlens.operators.latency import compute_steady_state_latency, sample_by_tick
from streamlens.operators.throughput import (
    OUTPUT_TOPIC,
    compute_active_means,
    compute_attempt_means,
    compute_experiment_means,
    compute_output_rates,
    compute_peak_loads,
    filter_polls_by_topic,
)
from streamlens.operators.topics import decode_output, filter_decoded_rows
from streamlens.sinks.folder import JobFolder
from streamlens.sources.tables import read_table


def active_mean_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's mean input and output throughput, excluding idle intervals."""
    return compute_active_means(read_table(spark, data_dir, "offset_polls"))


def sustainable_throughput_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    warm_up: int = 8,
    cool_down: int = 9,
) -> DataFrame:
    """Compute each configuration's sustainable throughput by averaging the steady-state means of its attempts.

    ``warm_up`` and ``cool_down`` are poll counts. Writes the means to ``attempts`` and ``experiments``.
    """
    folder = JobFolder(spark, out_dir, "sustainable_throughput")
    rates = compute_output_rates(read_table(spark, data_dir, "offset_polls"))
    runs = read_table(spark, data_dir, "experiment_runs")
    attempt_means = folder.publish(
        "attempts", compute_attempt_means(rates, runs, warm_up, cool_down)
    )
    experiment_means = folder.publish(
        "experiments", compute_experiment_means(attempt_means)
    )
    return null_safe_join(attempt_means, experiment_means, ["experiment_id"])


def steady_state_report_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    warm_up: int = 8,
    cool_down: int = 9,
) -> DataFrame:
    """Compute each run's steady-state throughput and latency, and write both to ``means``.

    Excludes the first ``warm_up`` and last ``cool_down`` rates of each run and latency samples of each partition.
    """
    rates = compute_output_rates(read_table(spark, data_dir, "offset_polls"))
    throughputs = compute_attempt_means(
        rates, read_table(spark, data_dir, "experiment_runs"), warm_up, cool_down
    )
    samples = filter_decoded_rows(
        sample_by_tick(
            decode_output(read_table(spark, data_dir, "output_log")), ticks_per_second=3
        )
    )
    latencies = compute_steady_state_latency(
        samples, warm_up, cool_down, by=["run_id"]
    ).toDF("run_id", "n_samples", "latency")
    means = (
        throughputs.drop("experiment_id")
        .toDF("run_id", "n_rates", "throughput")
        .join(latencies, "run_id", "left")
    )
    return JobFolder(spark, out_dir, "steady_state_report").publish(
        "means", means.fillna(0, ["n_samples"])
    )


def peak_throughput_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    span_ms: int = 20_000,
    spans: int = 7,
    load_percents: Sequence[int] = (90, 50),
) -> DataFrame:
    """Find each run's peak throughput over consecutive measurement intervals, and write the derived test loads."""
    polls = filter_polls_by_topic(
        read_table(spark, data_dir, "offset_polls"), OUTPUT_TOPIC
    )
    test_loads = compute_peak_loads(polls, span_ms, spans, load_percents)
    return JobFolder(spark, out_dir, "peak_throughput").publish(
        "test_loads", test_loads
    )
