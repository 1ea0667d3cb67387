"""Jobs that measure the impact of worker kills on each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streamlens.operators.health import (
    HEALTHY,
    find_first_output_growth,
    evaluate_soak_tests,
)
from streamlens.operators.latency import (
    compute_append_latencies,
    measure_latency_recovery,
)
from streamlens.operators.logs import checkpoints
from streamlens.operators.recovery import (
    measure_kill_impact,
    compute_recovery_curves,
    summarise_runs,
    classify_partition_stalls,
    compute_rollback_time,
)
from streamlens.operators.throughput import (
    OUTPUT_TOPIC,
    compute_output_rates,
    filter_polls_by_topic,
)
from streamlens.sinks.folder import JobFolder
from streamlens.sources.tables import read_table
from streamlens.storage import materialise


def recovery_report_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise each run's kills, throughput before and after the first kill, idle time and peak latency.

    Rows are upserted into the ``summary`` table by ``run_id``, so reprocessing a run replaces only its own row.
    """
    summaries = summarise_runs(
        read_table(spark, data_dir, "experiment_runs"),
        read_table(spark, data_dir, "kill_records"),
        compute_output_rates(read_table(spark, data_dir, "offset_polls")),
        compute_append_latencies(
            read_table(spark, data_dir, "output_log"), "append_ms"
        ),
    )
    return JobFolder(spark, out_dir, "recovery_report").merge(
        "summary", summaries, ["run_id"]
    )


def soak_check_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, polls: int = 10
) -> DataFrame:
    """Evaluate each kill-and-resume run: job health, which workers produced output, and how many tasks failed.

    Writes all results to ``verdicts``, and the runs that need investigation to ``unhealthy``.
    """
    folder = JobFolder(spark, out_dir, "soak_check")
    soak_results = evaluate_soak_tests(
        read_table(spark, data_dir, "probes"),
        read_table(spark, data_dir, "log_lines"),
        polls,
    )
    verdicts = folder.publish("verdicts", soak_results)
    folder.publish("unhealthy", verdicts.filter(col("verdict") != HEALTHY))
    return verdicts


def output_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the workers that produced output and when it was first observed, to help select a kill target."""
    return find_first_output_growth(read_table(spark, data_dir, "probes"))


def recovery_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_ms: int = 30_000,
    horizon_ms: int = 60_000,
    back_percent: int = 90,
) -> DataFrame:
    """For each kill, return the baseline throughput, the minimum throughput after the kill and the recovery time."""
    rates = compute_output_rates(read_table(spark, data_dir, "offset_polls"))
    return measure_kill_impact(
        read_table(spark, data_dir, "kill_records"),
        rates,
        baseline_ms,
        horizon_ms,
        back_percent,
    )


def rollback_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each kill, find the checkpoint that recovery restores from, its size and how much work is rolled back."""
    logged_checkpoints = materialise(
        checkpoints(read_table(spark, data_dir, "log_lines"))
    )
    return compute_rollback_time(
        read_table(spark, data_dir, "kill_records"), logged_checkpoints
    )


def failure_spread(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon_ms: int = 30_000,
    stall_ms: int = 2000,
) -> DataFrame:
    """Report whether a failure stalled all output partitions or only some, to distinguish global from local recovery."""
    polls = filter_polls_by_topic(
        read_table(spark, data_dir, "offset_polls"), OUTPUT_TOPIC
    )
    return classify_partition_stalls(
        polls, read_table(spark, data_dir, "kill_records"), horizon_ms, stall_ms
    )


def kill_aligned_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's recovery curve by aligning the throughput of its attempts on the kill time."""
    return compute_recovery_curves(
        compute_output_rates(read_table(spark, data_dir, "offset_polls")),
        read_table(spark, data_dir, "kill_records"),
        read_table(spark, data_dir, "experiment_runs"),
    )


def catch_up_time(
    spark: SparkSession, data_dir: str, *, percent: int = 95
) -> DataFrame:
    """Measure how long each run's latency takes to return to normal after its first kill."""
    latencies = compute_append_latencies(
        read_table(spark, data_dir, "output_log"), "append_ms"
    )
    return measure_latency_recovery(
        latencies, read_table(spark, data_dir, "kill_records"), percent
    )
