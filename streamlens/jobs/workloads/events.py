"""Streaming jobs over user events."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators.events import (
    ALLOWED_TRANSITIONS,
    DAY_MS,
    get_top_value_events,
)
from streamlens.sinks.folder import JobFolder
from streamlens.sources.tables import stream_table
from streamlens.streaming.keyed_state import StateMachine
from streamlens.streaming.runner import finalise_windows, run_queries, run_to_table


def top_value_window(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size_ms: int = DAY_MS,
    end_of_input: bool = True,
) -> DataFrame:
    """Stream each user's highest-value event in every tumbling window (one UTC day by default)."""
    folder = JobFolder.resumable(spark, out_dir, "top_value_window", size_ms=size_ms)
    top_events = get_top_value_events(stream_table(spark, data_dir, "events"), size_ms)
    table = run_to_table(
        folder, "open_windows", top_events, ["user_id", "window_start_ms"]
    )
    return finalise_windows(folder, table.read(), table.keys, end_of_input)


def invalid_transitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    allowed: Mapping[str, Sequence[str]] = ALLOWED_TRANSITIONS,
    end_of_input: bool = True,
) -> DataFrame:
    """Run a per-user state machine over the event stream, and write one alert for every transition not in ``allowed``.

    Events with the latest timestamp are only validated once a later event arrives, or at ``end_of_input``.
    """
    transitions = sorted(
        (from_type, to_type)
        for from_type, to_types in allowed.items()
        for to_type in to_types
    )
    folder = JobFolder.resumable(
        spark, out_dir, "invalid_transitions", allowed=transitions
    )
    state_machine = StateMachine(folder, allowed)
    run_queries(
        folder,
        alerts=state_machine.writer(
            stream_table(spark, data_dir, "events", whole_backlog=True)
        ),
    )
    return state_machine.alerts(end_of_input=end_of_input)
