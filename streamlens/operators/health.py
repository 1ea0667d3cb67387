"""Check whether a job stayed healthy after a worker failure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    row_number,
    struct,
    when,
)

from streamlens.functions.replies import job_state, parse_line_count
from streamlens.operators.logs import extract_task_failures
from streamlens.operators.ordered import with_previous
from streamlens.operators.probes import parse_probe_replies

HEALTHY = "healthy"


def assess_job_health(probes: DataFrame, n_polls: int) -> DataFrame:
    """Return each run's ``verdict`` from its first ``n_polls`` status polls.

    The result includes the number and job state of the first unhealthy poll. A job in any state other than
    ``RUNNING`` is classified as ``bad_state``. An unlisted job is ``crashed`` if it is missing from the first
    poll, and ``stopped`` otherwise.
    """
    run_window = Window.partitionBy("run_id").orderBy("time_ms", "subject")
    states = parse_probe_replies(probes, "status", job_state=job_state(col("reply")))
    initial_polls = states.withColumn("poll_no", row_number().over(run_window)).filter(
        col("poll_no") <= n_polls
    )
    unhealthy_poll = when(
        ~col("job_state").eqNullSafe("RUNNING"), struct("poll_no", "job_state")
    )
    first_unhealthy = (
        initial_polls.groupBy("run_id")
        .agg(F.min(unhealthy_poll).alias("trouble"))
        .select("run_id", "trouble.*")
    )
    verdict = (
        when(isnull("poll_no"), HEALTHY)
        .when(isnotnull("job_state"), "bad_state")
        .when(col("poll_no") == 1, "crashed")
        .otherwise("stopped")
    )
    return first_unhealthy.select(
        "run_id", verdict.alias("verdict"), "poll_no", "job_state"
    )


def find_first_output_growth(probes: DataFrame) -> DataFrame:
    """Return, per worker, the time of the first probe at which its already non-empty output file had grown."""
    line_counts = parse_probe_replies(
        probes, "lines", lines=parse_line_count(col("reply"))
    ).filter(isnotnull("lines"))
    host_counts = line_counts.select(
        "run_id", col("subject").alias("host"), "time_ms", "lines"
    )
    with_previous_count = with_previous(
        host_counts, ["run_id", "host"], ["time_ms"], {"earlier": "lines"}
    )
    increases = with_previous_count.filter(
        (col("earlier") != 0) & (col("lines") > col("earlier"))
    )
    return increases.groupBy("run_id", "host").agg(F.min("time_ms").alias("active_ms"))


def evaluate_soak_tests(
    probes: DataFrame, log_lines: DataFrame, n_polls: int
) -> DataFrame:
    """Extend ``assess_job_health`` with the first worker seen producing output and the number of task failures."""
    earliest_growth = F.min(struct("active_ms", "host")).alias("first")
    first_active_hosts = (
        find_first_output_growth(probes).groupBy("run_id").agg(earliest_growth)
    )
    failure_counts = (
        extract_task_failures(log_lines)
        .groupBy("run_id")
        .agg(count("*").alias("failed_tasks"))
    )
    return (
        assess_job_health(probes, n_polls)
        .join(
            first_active_hosts.select(
                "run_id", col("first.host").alias("active_host"), "first.active_ms"
            ),
            "run_id",
            "left",
        )
        .join(failure_counts, "run_id", "left")
        .fillna(0, ["failed_tasks"])
    )
