"""Parse and analyse consumer group offset commits from the raw text dump of the broker's commit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from streamlens.functions.numbers import counter_rate
from streamlens.functions.parsing import parse_digits
from streamlens.functions.text import split_commit_fields
from streamlens.operators.joins import null_safe_join
from streamlens.operators.kills import summarise_kills
from streamlens.operators.ordered import as_of_join, with_previous
from streamlens.operators.rows import with_columns_evaluated_once
from streamlens.operators.topics import PARTITION, OFFSET_KEY
from streamlens.storage import materialise

# File name of a run's commit dump, and the name prefix of the job's consumer groups.
COMMITS_FILE = "commits"
JOB_GROUP_PREFIX = "benchmark-group"

GROUP_PARTITION_KEY = ("run_id", "group_name", "topic", "part_no")


def parse_commit_lines(log_lines: DataFrame) -> DataFrame:
    """Parse each commit dump line and add its ``action``: ``commit``, ``delete``, or null if it is neither.

    Supports batch and streaming DataFrames.
    """
    tokenised = with_columns_evaluated_once(
        log_lines.filter(col("file_name") == COMMITS_FILE),
        words=split_commit_fields(col("line_text")),
    )
    parsed = with_columns_evaluated_once(
        tokenised,
        group_name=get("words", 0),
        topic=get("words", 1),
        part_no=parse_digits(get("words", 2), max_digits=9),
        committed_offset=parse_digits(get("words", 4)),
        commit_ms=parse_digits(get("words", 7)),
    )
    is_commit = isnotnull("committed_offset") & isnotnull("commit_ms")
    is_deletion = (array_size("words") == 4) & (get("words", 3) == "NULL")
    action = (
        when(isnull("part_no"), None)
        .when(is_commit, "commit")
        .when(is_deletion, "delete")
    )
    return parsed.withColumn("action", action).drop("words", "file_name")


def filter_commits(parsed_lines: DataFrame) -> DataFrame:
    """Keep only the commits in the output of ``parse_commit_lines``."""
    commits = parsed_lines.filter(col("action") == "commit")
    return commits.select(
        "run_id",
        "line_no",
        "group_name",
        "topic",
        "part_no",
        "committed_offset",
        "commit_ms",
    )


def get_latest_actions(parsed_lines: DataFrame) -> DataFrame:
    """Return the latest commit or deletion, by line number, per consumer group and partition.

    Supports batch and streaming DataFrames.
    """
    latest_action = F.max(
        struct("line_no", "committed_offset", "commit_ms", "action")
    ).alias("last")
    actions = parsed_lines.filter(isnotnull("action"))
    return (
        actions.groupBy(*GROUP_PARTITION_KEY)
        .agg(latest_action)
        .select(*GROUP_PARTITION_KEY, "last.*")
    )


def get_job_commits(log_lines: DataFrame, prefix: str = JOB_GROUP_PREFIX) -> DataFrame:
    """Return the commits made by each run's own job.

    A job joins a new consumer group every time it starts, and the dump also contains the groups of earlier
    jobs. The run's group is the one with the given prefix that committed last.
    """
    commits = filter_commits(parse_commit_lines(log_lines)).drop("topic")
    candidates = materialise(commits.filter(col("group_name").startswith(prefix)))
    last_lines = candidates.groupBy("run_id", "group_name").agg(
        F.max("line_no").alias("line_no")
    )
    latest_groups = last_lines.groupBy("run_id").agg(
        max_by("group_name", "line_no").alias("group_name")
    )
    return null_safe_join(
        candidates, latest_groups, ["run_id", "group_name"], "left_semi"
    )


def compute_input_rates(commits: DataFrame) -> DataFrame:
    """Add ``input_rate``: the records per second consumed since the partition's previous commit."""
    previous_cols = {"earlier_offset": "committed_offset", "earlier_ms": "commit_ms"}
    rate = counter_rate(
        col("committed_offset") - col("earlier_offset"),
        col("commit_ms") - col("earlier_ms"),
    )
    return (
        with_previous(commits, PARTITION, ["line_no"], previous_cols)
        .withColumn("input_rate", rate)
        .drop(*previous_cols)
    )


def compute_consumer_lag(input_polls: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute, at each poll, the latest commit's lag behind the partition's end offset and the age of that commit."""
    latest_offset = max_by("committed_offset", "line_no").alias("committed_offset")
    deduplicated_commits = commits.groupBy(*PARTITION, "commit_ms").agg(latest_offset)
    polls = input_polls.select(*PARTITION, "time_ms", "high_offset")
    return as_of_join(
        polls, deduplicated_commits, PARTITION, time="time_ms", fact_time="commit_ms"
    ).select(
        *PARTITION,
        "time_ms",
        "committed_offset",
        (col("high_offset") - col("committed_offset")).alias("lag_records"),
        (col("time_ms") - col("commit_ms")).alias("commit_age_ms"),
    )


def find_resume_offsets(
    input_log: DataFrame, commits: DataFrame, kills: DataFrame
) -> DataFrame:
    """Return each input partition's resume offset and unread record counts for a job restarted after its first kill.

    ``backlog`` counts the unread records already in the topic at the time of the kill. A partition without
    a commit is read from its earliest offset.
    """
    first_kills = summarise_kills(kills).select("run_id", "first_kill_ms")
    pre_kill_commits = null_safe_join(commits, first_kills, ["run_id"]).filter(
        col("commit_ms") <= col("first_kill_ms")
    )
    saved_offsets = pre_kill_commits.groupBy(*PARTITION).agg(
        max_by("committed_offset", "line_no").alias("saved_offset")
    )

    is_pre_kill = (col("append_ms") <= col("first_kill_ms")).alias("early")
    input_offsets = (
        null_safe_join(input_log, first_kills, ["run_id"])
        .select(*OFFSET_KEY, is_pre_kill)
        .distinct()
    )
    is_unread = isnull("saved_offset") | (col("log_offset") >= col("saved_offset"))
    return (
        null_safe_join(input_offsets, materialise(saved_offsets), PARTITION, "left")
        .groupBy(*PARTITION, "saved_offset")
        .agg(
            coalesce("saved_offset", F.min("log_offset")).alias("resume_offset"),
            isnotnull("saved_offset").alias("from_commit"),
            count_if(is_unread & col("early")).alias("backlog"),
            count_if(is_unread & ~col("early")).alias("later_rows"),
        )
        .drop("saved_offset")
    )
