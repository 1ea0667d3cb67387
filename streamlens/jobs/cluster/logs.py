"""Extract failures, checkpoints and worker output from the collected logs."""

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators.logs import (
    checkpoints,
    compute_downtimes,
    extract_error_events,
    preview_worker_output,
    extract_task_failures,
)
from streamlens.sources.tables import read_table


def failed_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the task failures that the coordinator logged in each run."""
    return extract_task_failures(read_table(spark, data_dir, "log_lines"))


def log_error_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract warning and error events from all logs, including their multi-line stack traces."""
    return extract_error_events(read_table(spark, data_dir, "log_lines"))


def output_preview(
    spark: SparkSession, data_dir: str, *, banner_lines: int = 31, shown: int = 5
) -> DataFrame:
    """Show the first output lines of every worker that printed more than its start-up banner."""
    return preview_worker_output(
        read_table(spark, data_dir, "log_lines"), banner_lines, shown
    )


def task_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each task failure's detection delay after the kill and its downtime until the task restarted."""
    return compute_downtimes(
        read_table(spark, data_dir, "log_lines"),
        read_table(spark, data_dir, "kill_records"),
    )


def checkpoint_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each checkpoint's duration and size, and whether it was lost to a failure."""
    return checkpoints(read_table(spark, data_dir, "log_lines"))
