"""Throughput and latency metrics reported by the job itself."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, isnull, lit, when

from streamlens.functions.replies import (
    parse_latency_labels,
    parse_metric_labels,
    metric_reading,
)
from streamlens.operators.joins import range_join
from streamlens.operators.probes import PROBE_TIME_KEY, parse_probe_replies
from streamlens.operators.rows import with_columns_evaluated_once

_STATISTICS = ("mean", "median", "p99")
_SINK_LATENCY_PATTERN = rf"\.operator_id\.[^.]+\.operator_subtask_index\.[0-9]{{1,9}}\.latency_({'|'.join(_STATISTICS)})\z"


def parse_metrics(probes_df: DataFrame) -> DataFrame:
    """Parse and deduplicate metric probes into subject labels and a ``reading``, or ``raw_reply`` if parsing fails."""
    readings_df = with_columns_evaluated_once(
        probes_df.filter(col("kind").isin("rate", "latency")),
        reading=metric_reading(col("reply")),
    )
    raw_reply = when(isnull("reading"), col("reply")).alias("raw_reply")
    deduplicated_df = readings_df.select(
        *PROBE_TIME_KEY, "kind", "subject", "reading", raw_reply
    ).distinct()
    labelled_df = with_columns_evaluated_once(
        deduplicated_df, labels=parse_metric_labels(col("kind"), col("subject"))
    )
    return labelled_df.select(
        *PROBE_TIME_KEY, "kind", "subject", "labels.*", "reading", "raw_reply"
    )


def compute_reported_throughput(probes_df: DataFrame) -> DataFrame:
    """Sum the source subtasks' rates per poll, truncating each rate first, and count the unparseable replies."""
    return (
        parse_probe_replies(probes_df, "rate", reading=metric_reading(col("reply")))
        .groupBy(*PROBE_TIME_KEY)
        .agg(
            count("*").alias("subtasks"),
            count_if(isnull("reading")).alias("unreadable"),
            coalesce(F.sum("reading"), lit(0)).alias("throughput"),
        )
    )


def compute_reported_latency(probes_df: DataFrame) -> DataFrame:
    """Return each sink subtask's mean, median and p99 latency per poll, taking the maximum across its sources."""
    latency_probes_df = probes_df.filter(
        (col("kind") == "latency") & col("subject").rlike(_SINK_LATENCY_PATTERN)
    )
    readings_df = with_columns_evaluated_once(
        latency_probes_df,
        **parse_latency_labels(col("subject")),
        reading=metric_reading(col("reply")),
    )
    max_latencies = (
        F.max(when(col("statistic") == name, col("reading"))).alias(f"latency_{name}")
        for name in _STATISTICS
    )
    return readings_df.groupBy(*PROBE_TIME_KEY, "operator_id", "subtask").agg(
        *max_latencies
    )


def compute_reporting_error(
    reported_df: DataFrame, measured_df: DataFrame, trailing_ms: int
) -> DataFrame:
    """Compute each run's absolute error between reported throughput and the trailing mean of the measured rates.

    ``reported_df`` comes from ``compute_reported_throughput``. Polls with any unparseable reply are excluded.
    """
    complete_polls_df = reported_df.filter(col("unreadable") == 0).select(
        "run_id", col("time_ms").alias("reported_ms"), "throughput"
    )
    joined_df = range_join(
        measured_df,
        complete_polls_df,
        ["run_id"],
        time="time_ms",
        anchor_time="reported_ms",
        before_ms=trailing_ms,
        after_ms=0,
    )
    errors_df = joined_df.groupBy("run_id", "reported_ms", "throughput").agg(
        F.abs(col("throughput") - avg("rate")).alias("error")
    )
    return errors_df.groupBy("run_id").agg(
        count("*").alias("rounds"),
        avg("throughput").alias("mean_reported"),
        avg("error").alias("mean_abs_error"),
        F.max("error").alias("max_abs_error"),
    )
