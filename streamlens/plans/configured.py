"""Build a single query plan for the jobs of many runs.

Each run's job parameters are parsed from its config and kept in columns, so any number of different jobs
execute as one query instead of one query per run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    when,
)

from streamlens.functions.keys import (
    apply_rekey_stages,
    compose_rekey_stages,
    rekey_large_keyspace,
)
from streamlens.operators.configs import all_positive, keyspace, parse_pipeline_settings
from streamlens.operators.joins import null_safe_join
from streamlens.operators.topics import OFFSET_KEY, parse_input_messages
from streamlens.operators.windows import (
    Clock,
    SlidingWindow,
    clock_time,
    get_latest_per_pane,
    get_latest_per_window,
)
from streamlens.sources.generators import generate_messages

_SIZE_SETTINGS = ("parallelism", "stages", "window_ms", "slide_ms", "keys_per_part")
_OUTPUT_COLUMNS = ("run_id", "window_start_ms", "msg_key", "input_ts", "seq", "n")


def plan_replays(runs: DataFrame) -> DataFrame:
    """Return each run with its job parameters, or with the validation error (``problem``) that prevents a replay."""
    settings = parse_pipeline_settings(
        runs, *_SIZE_SETTINGS, "operator_name", "shuffle", "clock"
    ).withColumn("keyspace", keyspace())
    runs_with_settings = runs.select("run_id", "config").join(
        settings.drop("config"), "run_id", "left"
    )
    is_windowed = col("operator_name") == "window"
    error_conditions = {
        "not a description of the configurable job": isnull("operator_name"),
        **{
            f"{name} is not a positive integer": ~all_positive(name)
            for name in _SIZE_SETTINGS
        },
        "the key space exceeds 64 bits": isnull("keyspace"),
        "the operator is neither map nor window": ~col("operator_name").isin(
            "map", "window"
        ),
        "shuffle is neither true nor false": isnull("shuffle"),
        "processing-time windows cannot be replayed": is_windowed
        & (col("clock") == "processing"),
    }
    first_error = coalesce(
        *(when(condition, reason) for reason, condition in error_conditions.items())
    )
    validated = runs_with_settings.withColumns(
        {"problem": first_error, "windowed": is_windowed}
    )

    # The source derives the initial key by re-keying the sequence number, so it counts as one more keyed map stage.
    num_rekeys = 1 + when(
        col("shuffle"), col("stages") - is_windowed.cast("int")
    ).otherwise(0)
    composed_rekey = when(
        isnull("problem"), compose_rekey_stages(num_rekeys, "keyspace")
    )
    job_columns = ("windowed", "shuffle", "clock", "window_ms", "slide_ms", "keyspace")
    return validated.withColumn("fused", composed_rekey).select(
        "run_id", "config", "problem", *job_columns, "fused.*"
    )


def replay_runs(input_log: DataFrame, plans: DataFrame) -> DataFrame:
    """Replay each valid run from ``plan_replays``, returning a row per message, or per window with its count ``n``."""
    valid_plans = plans.filter(isnull("problem")).drop("config", "problem")

    def apply_map_stages(runs: DataFrame, *extra_columns: str) -> DataFrame:
        messages = parse_input_messages(null_safe_join(input_log, runs, ["run_id"]))
        key = apply_rekey_stages("seq", "multiplier", "addend", "keyspace").alias(
            "msg_key"
        )
        return messages.select(
            *OFFSET_KEY, key, "input_ts", "seq", *extra_columns
        ).distinct()

    def replay_window_runs(runs: DataFrame, clock: Clock) -> DataFrame:
        return _windows(
            apply_map_stages(runs, "append_ms", "window_ms", "slide_ms", "shuffle"),
            clock,
        )

    window_runs = valid_plans.filter("windowed")
    uses_ingestion_time = col("clock") == "ingestion"
    map_output = apply_map_stages(valid_plans.filter(~col("windowed"))).withColumns(
        {"window_start_ms": lit(None), "n": lit(1)}
    )
    return (
        replay_window_runs(window_runs.filter(uses_ingestion_time), "ingestion")
        .unionByName(
            replay_window_runs(window_runs.filter(~uses_ingestion_time), "event")
        )
        .unionByName(map_output.select(*_OUTPUT_COLUMNS))
    )


def select_graph_only_runs(runs: DataFrame, *extra_settings: str) -> DataFrame:
    """Select runs that generate their own load at a fixed rate, with their load settings and ``extra_settings``."""
    size_settings = ("parallelism", "rate", "keys_per_part")
    settings = parse_pipeline_settings(
        runs, *size_settings, "graph_only", "shuffle", *extra_settings
    )
    return settings.filter(
        col("graph_only") & isnotnull("shuffle") & all_positive(*size_settings)
    )


def generate_map_output(runs: DataFrame, seconds: int) -> DataFrame:
    """Generate the messages emitted by the last stage of graph-only map runs."""
    settings = select_graph_only_runs(runs, "operator_name", "stages")
    map_runs = settings.filter((col("operator_name") == "map") & all_positive("stages"))
    messages = _generate_and_map(map_runs, col("stages"), seconds)
    return messages.select("run_id", "subtask", "seq", "input_ts", "msg_key")


def generate_window_output(runs: DataFrame, seconds: int) -> DataFrame:
    """Generate the window results of graph-only window runs.

    Messages are generated as they are processed, so event, ingestion and processing time are all equal.
    """
    window_settings = ("stages", "window_ms", "slide_ms")
    settings = select_graph_only_runs(runs, "operator_name", *window_settings)
    window_runs = settings.filter(
        (col("operator_name") == "window") & all_positive(*window_settings)
    )
    return _windows(_generate_and_map(window_runs, col("stages") - 1, seconds), "event")


def _generate_and_map(
    runs: DataFrame, num_map_stages: Column, seconds: int
) -> DataFrame:
    """Generate messages and apply the map stages one by one, so that the runtime reflects the pipeline depth."""

    def apply_stage(key: Column, _: Column) -> Column:
        return when(
            col("shuffle"), rekey_large_keyspace(key, "parallelism", "keys_per_part")
        ).otherwise(key)

    final_key = aggregate(
        array_repeat(lit(True), num_map_stages.cast("int")), col("msg_key"), apply_stage
    )
    return generate_messages(runs, seconds).withColumn("msg_key", final_key)


def _windows(messages: DataFrame, clock: Clock) -> DataFrame:
    """Return the latest message in each of a run's sliding windows: per key if ``shuffle``, else across all keys."""
    keys = ["run_id", "window_key", "slide_ms"]
    window = SlidingWindow("window_ms", "slide_ms")
    keyed = messages.withColumn("window_key", when(col("shuffle"), col("msg_key")))
    panes = get_latest_per_pane(
        keyed, keys, clock_time(clock, "append_ms"), window, "msg_key"
    )
    return get_latest_per_window(panes, keys, window, clock).select(*_OUTPUT_COLUMNS)
