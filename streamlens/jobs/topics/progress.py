"""Jobs that track a streaming job's progress through its input topic."""

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators.commits import (
    JOB_GROUP_PREFIX,
    compute_input_rates,
    get_job_commits,
    compute_consumer_lag,
    find_resume_offsets,
)
from streamlens.operators.throughput import INPUT_TOPIC, filter_polls_by_topic
from streamlens.sinks.folder import JobFolder
from streamlens.sinks.reports import publish_series
from streamlens.sources.tables import read_table


def input_progress_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    group_prefix: str = JOB_GROUP_PREFIX
) -> DataFrame:
    """Extract the offsets that each run's job committed, derive its input rate, and write a report per run."""
    progress = compute_input_rates(
        get_job_commits(read_table(spark, data_dir, "log_lines"), group_prefix)
    )
    columns = {"PARTITION": "part_no", "OFFSET": "committed_offset", "TS": "commit_ms"}
    return publish_series(
        JobFolder(spark, out_dir, "input_progress"),
        progress,
        columns,
        order=["line_no"],
    )


def consumer_lag(
    spark: SparkSession, data_dir: str, *, group_prefix: str = JOB_GROUP_PREFIX
) -> DataFrame:
    """Compute the lag between the job's committed offset and each input partition's end offset at every poll."""
    polls = filter_polls_by_topic(
        read_table(spark, data_dir, "offset_polls"), INPUT_TOPIC
    )
    return compute_consumer_lag(
        polls, get_job_commits(read_table(spark, data_dir, "log_lines"), group_prefix)
    )


def resume_from_commits(
    spark: SparkSession, data_dir: str, *, group_prefix: str = JOB_GROUP_PREFIX
) -> DataFrame:
    """Find each partition's resume offset for a job restarted after the first kill, and count the records to read."""
    commits = get_job_commits(read_table(spark, data_dir, "log_lines"), group_prefix)
    return find_resume_offsets(
        read_table(spark, data_dir, "input_log"),
        commits,
        read_table(spark, data_dir, "kill_records"),
    )
