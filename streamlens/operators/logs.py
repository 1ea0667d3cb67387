"""Extract run events from coordinator and worker logs and output files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    instr,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    substr,
    when,
)

from streamlens.functions.parsing import regexp_extract_or_null
from streamlens.functions.text import parse_log_level, entry_message, entry_time_ms
from streamlens.operators.joins import null_safe_join
from streamlens.operators.kills import get_distinct_kill_times
from streamlens.operators.ordered import (
    RunningAggregate,
    as_of_join,
    with_running_aggregates,
)
from streamlens.operators.rows import with_columns_evaluated_once
from streamlens.storage import materialise

COORDINATOR_LOG = "master"
LOG_FILE_KEY = ("run_id", "file_name")

_FAILURE_SUFFIX = "RUNNING to FAILED."
_STATE_TRANSITION_PATTERN = r"(?s)^(.+) switched from [A-Z]+ to (FAILED|RUNNING)\.\s*\z"
_CHECKPOINT_PATTERN = r"^Checkpoint ([0-9]{1,18}) (?:(started|abandoned)|completed \(([0-9]{1,18}) bytes\))\.\z"


def extract_task_failures(log_lines_df: DataFrame) -> DataFrame:
    """Extract the coordinator log lines that report a running task as failed, starting at the first ``"- "``."""
    line_text = col("line_text")
    start_pos = instr("line_text", "- ")
    failures_df = _filter_coordinator_lines(log_lines_df).filter(
        line_text.endswith(_FAILURE_SUFFIX) & (start_pos > 0)
    )
    return failures_df.select(
        "run_id", "line_no", substr(line_text, start_pos).alias("failure_text")
    )


def extract_error_events(log_lines_df: DataFrame) -> DataFrame:
    """Extract warnings, errors and multi-line entries from all logs, with any continuation lines in ``trace``."""
    file_name = col("file_name")
    line_text = col("line_text")
    lines_df = with_columns_evaluated_once(
        log_lines_df.filter(
            (file_name == COORDINATOR_LOG) | file_name.endswith(".log")
        ),
        time_ms=entry_time_ms(line_text),
    )
    with_traces_df = lines_df.filter(isnotnull("time_ms")).join(
        materialise(_collect_stack_traces(lines_df)), [*LOG_FILE_KEY, "line_no"], "left"
    )
    entries_df = with_traces_df.withColumn("log_level", parse_log_level(line_text))
    return entries_df.filter(
        col("log_level").isin("WARN", "ERROR") | isnotnull("trace")
    ).select(
        *LOG_FILE_KEY,
        "line_no",
        "time_ms",
        "log_level",
        entry_message(line_text).alias("message"),
        coalesce("trace_lines", lit(0)).alias("trace_lines"),
        "trace",
    )


def preview_worker_output(
    log_lines_df: DataFrame, banner_lines: int, preview_lines: int
) -> DataFrame:
    """Preview each worker output file that is longer than the banner.

    Returns the last ``preview_lines`` of the file's first ``banner_lines + preview_lines`` lines. Spark applies
    the row number limit before the shuffle, so a large file is never shuffled in full.
    """
    file_window = Window.partitionBy(*LOG_FILE_KEY)
    output_lines_df = log_lines_df.filter(col("file_name").endswith(".out"))
    numbered_df = output_lines_df.withColumn(
        "place", row_number().over(file_window.orderBy("line_no"))
    )
    head_df = numbered_df.filter(
        col("place") <= banner_lines + preview_lines
    ).withColumn("length", F.max("place").over(file_window))
    is_preview_line = (col("length") > banner_lines) & (
        col("place") > col("length") - preview_lines
    )
    return head_df.filter(is_preview_line).select(*LOG_FILE_KEY, "line_no", "line_text")


def compute_downtimes(log_lines_df: DataFrame, kills_df: DataFrame) -> DataFrame:
    """Compute each task failure's detection time (since the latest kill) and downtime (until the task runs again)."""
    message = col("message")
    parsed_df = with_columns_evaluated_once(
        _parse_coordinator_entries(log_lines_df, containing=" switched from "),
        task=regexp_extract_or_null(message, _STATE_TRANSITION_PATTERN, 1),
        state=regexp_extract_or_null(message, _STATE_TRANSITION_PATTERN, 2),
    )
    transitions_df = materialise(parsed_df.filter(isnotnull("state")).drop("message"))

    def get_transitions_to(state: str, line_alias: str, time_alias: str) -> DataFrame:
        aliases = {"line_no": line_alias, "time_ms": time_alias}
        return (
            transitions_df.filter(col("state") == state)
            .drop("state")
            .withColumnsRenamed(aliases)
        )

    failures_df = get_transitions_to("FAILED", "line_no", "failed_ms")
    restarts_df = get_transitions_to("RUNNING", "running_line", "running_ms")
    outages_df = as_of_join(
        failures_df,
        restarts_df,
        ["run_id", "task"],
        time="line_no",
        fact_time="running_line",
        forward=True,
    )
    failure_times_df = failures_df.select("run_id", "failed_ms").distinct()
    latest_kills_df = as_of_join(
        failure_times_df,
        get_distinct_kill_times(kills_df),
        ["run_id"],
        time="failed_ms",
        fact_time="kill_ms",
    )
    failed_ms = col("failed_ms")
    return null_safe_join(outages_df, latest_kills_df, ["run_id", "failed_ms"]).select(
        "run_id",
        "line_no",
        "task",
        "failed_ms",
        (failed_ms - col("kill_ms")).alias("detect_ms"),
        (col("running_ms") - failed_ms).alias("downtime_ms"),
    )


def checkpoints(log_lines_df: DataFrame) -> DataFrame:
    """Return each started checkpoint's outcome, duration and size, based on the first end event after its start."""
    checkpoint_no, event_type, size_bytes = (
        regexp_extract_or_null(col("message"), _CHECKPOINT_PATTERN, group)
        for group in (1, 2, 3)
    )
    parsed_df = with_columns_evaluated_once(
        _parse_coordinator_entries(log_lines_df, containing=" - Checkpoint "),
        checkpoint_no=checkpoint_no.cast("long"),
        verb=coalesce(event_type, lit("completed")),
        size_bytes=size_bytes.cast("long"),
    )
    events_df = materialise(
        parsed_df.filter(isnotnull("checkpoint_no")).drop("message")
    )
    checkpoint_key = ["run_id", "checkpoint_no"]
    is_start = col("verb") == "started"

    starts_df = (
        events_df.filter(is_start)
        .groupBy(*checkpoint_key)
        .agg(
            F.min("line_no").alias("start_line"),
            min_by("time_ms", "line_no").alias("started_ms"),
        )
    )
    end_candidates_df = null_safe_join(
        events_df.filter(~is_start), starts_df, checkpoint_key
    ).filter(col("line_no") > col("start_line"))
    ends_df = end_candidates_df.groupBy(*checkpoint_key).agg(
        min_by(struct("verb", "time_ms", "size_bytes"), "line_no").alias("end")
    )
    return starts_df.join(ends_df, checkpoint_key, "left").select(
        *checkpoint_key,
        "started_ms",
        coalesce("end.verb", lit("pending")).alias("outcome"),
        (col("end.time_ms") - col("started_ms")).alias("duration_ms"),
        "end.size_bytes",
    )


def _collect_stack_traces(lines_df: DataFrame) -> DataFrame:
    """Concatenate continuation lines (those without a timestamp), keyed by the ``line_no`` of their log entry."""
    is_entry = isnotnull("time_ms")
    projected_df = lines_df.select(
        *LOG_FILE_KEY, "line_no", when(~is_entry, col("line_text")).alias("text")
    )
    aggregates = {
        "entry_no": RunningAggregate(F.max, when(isnull("text"), col("line_no")))
    }
    continuations_df = with_running_aggregates(
        materialise(projected_df), LOG_FILE_KEY, ["line_no"], aggregates
    ).dropna(subset=["text", "entry_no"])
    sorted_lines = sort_array(collect_list(struct("line_no", "text")))["text"]
    return continuations_df.groupBy(
        *LOG_FILE_KEY, col("entry_no").alias("line_no")
    ).agg(
        count("*").alias("trace_lines"), array_join(sorted_lines, "\n").alias("trace")
    )


def _filter_coordinator_lines(log_lines_df: DataFrame) -> DataFrame:
    return log_lines_df.filter(col("file_name") == COORDINATOR_LOG)


def _parse_coordinator_entries(log_lines_df: DataFrame, containing: str) -> DataFrame:
    """Parse the timestamp and message of coordinator entries. The text filter is pushed down to reduce parsing."""
    line_text = col("line_text")
    timestamped_df = with_columns_evaluated_once(
        _filter_coordinator_lines(log_lines_df).filter(line_text.contains(containing)),
        time_ms=entry_time_ms(line_text),
    )
    entries_df = timestamped_df.filter(isnotnull("time_ms"))
    return entries_df.select(
        "run_id", "line_no", "time_ms", entry_message(line_text).alias("message")
    )
