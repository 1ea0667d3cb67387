"""Time series built from a job's self-reported metrics."""

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators.metrics import (
    compute_reported_latency,
    compute_reported_throughput,
    compute_reporting_error,
)
from streamlens.operators.throughput import compute_output_rates
from streamlens.sinks.folder import JobFolder
from streamlens.sinks.reports import publish_series
from streamlens.sources.tables import read_table


def metric_throughput_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each run's throughput series from the rates that its sources report, and write a report per run."""
    series = compute_reported_throughput(read_table(spark, data_dir, "probes"))
    columns = {"TIME": "time_ms", "THROUGHPUT": "throughput"}
    return publish_series(
        JobFolder(spark, out_dir, "metric_throughput"),
        series,
        columns,
        order=["time_ms"],
    )


def metric_latency_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each run's latency series from the metrics that its sinks report, and write a report per run."""
    series = compute_reported_latency(read_table(spark, data_dir, "probes"))
    columns = {
        "TIME": "time_ms",
        "LATENCY_MEAN": "latency_mean",
        "LATENCY_MEDIAN": "latency_median",
        "LATENCY_P99": "latency_p99",
    }
    folder = JobFolder(spark, out_dir, "metric_latency")
    return publish_series(
        folder, series, columns, order=["time_ms", "operator_id", "subtask"]
    )


def metric_accuracy(
    spark: SparkSession, data_dir: str, *, trailing_ms: int = 5000
) -> DataFrame:
    """Compare a job's self-reported throughput with the throughput measured at its output topic."""
    reported = compute_reported_throughput(read_table(spark, data_dir, "probes"))
    return compute_reporting_error(
        reported,
        compute_output_rates(read_table(spark, data_dir, "offset_polls")),
        trailing_ms,
    )
