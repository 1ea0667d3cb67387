"""Queries over a stream of user events."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, unix_micros

from streamlens.operators.ordered import with_previous
from streamlens.operators.windows import with_tumbling_window
from streamlens.session import get_block_width

DAY_MS = 86_400_000
STEP_ORDER = ("ts_us", "event_id", "event_type")

ALLOWED_TRANSITIONS = {
    "signup": ("view",),
    "view": ("view", "click"),
    "click": ("view", "click", "purchase"),
    "purchase": ("view",),
    "error": ("view",),
}


def get_top_value_events(events: DataFrame, size_ms: int) -> DataFrame:
    """Return each user's highest-value event per tumbling window. Supports batch and streaming DataFrames."""
    windowed_events = with_tumbling_window(
        events.dropna(subset=["ts", "user_id", "value"]), "ts", size_ms
    )
    top_event = F.max(struct("value", "event_id"))
    return windowed_events.groupBy("user_id", "window_start_ms").agg(
        top_event["event_id"].alias("event_id"),
        top_event["value"].alias("top_value"),
        count("*").alias("n"),
    )


def extract_user_steps(events: DataFrame) -> DataFrame:
    """Select ``user_id`` and the ``STEP_ORDER`` columns of events that can trigger a user state transition."""
    valid_events = events.dropna(subset=["user_id", "ts", "event_type"])
    return valid_events.withColumn("ts_us", unix_micros("ts")).select(
        "user_id", *STEP_ORDER
    )


def find_invalid_transitions(
    user_steps: DataFrame, allowed_transitions: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Deduplicate ``extract_user_steps`` output and return each user's transitions not in ``allowed_transitions``."""
    previous_cols = {"previous_id": "event_id", "from_type": "event_type"}
    width_us = get_block_width(user_steps.sparkSession)
    transitions = with_previous(
        user_steps.distinct(), ["user_id"], STEP_ORDER, previous_cols, width=width_us
    )
    is_allowed = lit(False)
    for from_type, to_types in allowed_transitions.items():
        is_allowed |= (col("from_type") == from_type) & col("event_type").isin(
            *to_types
        )
    return transitions.filter(isnotnull("from_type") & ~is_allowed).select(
        "user_id",
        "previous_id",
        "event_id",
        "from_type",
        col("event_type").alias("to_type"),
        "ts_us",
    )
