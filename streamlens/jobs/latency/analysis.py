"""Latency analysis over all records of the stored output topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from streamlens.models.clipping import sigma_clipped_baselines
from streamlens.operators.latency import (
    compute_append_latencies,
    compute_approx_percentiles,
    summarise_latency_by_failure_phase,
    compare_systems,
    compute_rolling_stats,
    compute_sampling_error,
    compute_visibility_latencies,
)
from streamlens.operators.topics import transaction_ends
from streamlens.sources.tables import read_table


def visibility_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each committed record's latency until it is visible to read-committed consumers, and its commit delay."""
    output_log = read_table(spark, data_dir, "output_log")
    return compute_visibility_latencies(output_log, transaction_ends(output_log)).drop(
        "append_ms"
    )


def rolling_latency_stats(
    spark: SparkSession, data_dir: str, *, history: int = 10
) -> DataFrame:
    """Compute the rolling mean, median and p99 latency over each output partition's last ``history`` records."""
    return compute_rolling_stats(
        compute_append_latencies(read_table(spark, data_dir, "output_log")), history
    )


def latency_by_failure_phase(
    spark: SparkSession, data_dir: str, *, recovery_ms: int = 30_000
) -> DataFrame:
    """Compare each run's exact latency distribution before its failures, during recovery and afterwards."""
    latencies = compute_append_latencies(
        read_table(spark, data_dir, "output_log"), "append_ms"
    )
    return summarise_latency_by_failure_phase(
        latencies, read_table(spark, data_dir, "kill_records"), recovery_ms
    )


def stride_sampling_error(
    spark: SparkSession, data_dir: str, *, resolutions: Sequence[int] = (2, 201, 10_000)
) -> DataFrame:
    """Measure the latency sampling error at several strides, compared with using all records."""
    return compute_sampling_error(
        read_table(spark, data_dir, "output_log"), resolutions
    )


def system_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exact latency percentiles of the systems under test on otherwise identical configurations."""
    latencies = compute_append_latencies(read_table(spark, data_dir, "output_log"))
    return compare_systems(latencies, read_table(spark, data_dir, "experiment_runs"))


def latency_percentiles_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    per_mille: Sequence[int] = (500, 900, 990, 999),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate latency percentiles per run and across all runs, within the given rank error."""
    return compute_approx_percentiles(
        compute_append_latencies(read_table(spark, data_dir, "output_log")),
        per_mille,
        rank_error,
    )


def latency_baseline_clipping(
    spark: SparkSession, data_dir: str, *, sigmas: int = 3
) -> DataFrame:
    """Estimate each run's baseline latency by iterative sigma clipping of outliers, without using failure times."""
    return sigma_clipped_baselines(
        compute_append_latencies(read_table(spark, data_dir, "output_log")), sigmas
    )
