"""Keyed state for operators that process every row in order.

Spark's stateful processors send all of a key's rows in a micro-batch to one task, unordered. These
operators instead store state in a keyed table and order each time range with the block-wise window
functions, so a hot key is spread across many tasks. Each range reads only the state for its own keys. Output is
committed before state, so a replay either starts from the same state or finds the range already complete.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from streamlens.operators.events import (
    STEP_ORDER,
    find_invalid_transitions,
    extract_user_steps,
)
from streamlens.operators.joins import null_safe_join
from streamlens.operators.keyed import KEY_STATE_SCHEMA, apply_stateful_map
from streamlens.sinks.folder import JobFolder
from streamlens.storage import cached
from streamlens.streaming.ranges import time_ordered_sink


class StatefulMap:
    """Runs ``apply_stateful_map`` on a stream whose micro-batches are in arrival order."""

    OUTPUT = "msg_key long, n_seen long, seq long, input_ts long, draw long, n_writes long, out_key long"

    def __init__(
        self, folder: JobFolder, keyspace: int, rewrite_probability: float
    ) -> None:
        self._folder = folder
        self._keyspace = keyspace
        self._rewrite_probability = rewrite_probability
        self._output = folder.versioned("output")
        self._state = folder.keyed_table("key_state", KEY_STATE_SCHEMA, ["msg_key"])

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return the stream writer that applies the map to ``messages_df``."""
        return time_ordered_sink(
            messages_df, self._folder, "arrival_ms", self._map_range
        )

    def output(self) -> DataFrame:
        """Return all messages mapped so far."""
        return self._output.read(self.OUTPUT)

    def _map_range(self, messages_df: DataFrame, version: int) -> None:
        state_df = self._state.read(matching=messages_df.select("msg_key").distinct())
        self._output.write(
            apply_stateful_map(
                messages_df, self._keyspace, self._rewrite_probability, state_df
            ),
            version,
        )
        output_df = self._output.read(self.OUTPUT, [version])
        new_state_df = output_df.groupBy("msg_key").agg(
            *(F.max(name).alias(name) for name in ("n_seen", "n_writes"))
        )
        self._state.upsert(new_state_df, version)


class StateMachine:
    """Runs ``find_invalid_transitions`` on a time-ordered stream, keeping each user's last step as state.

    Events with the latest timestamp are buffered until a later timestamp arrives or the input ends, because more
    events with that timestamp may still arrive and sort before them. An event that precedes its user's last
    validated step is out of order and is routed to ``late``.
    """

    STEPS = "user_id long, ts_us long, event_id long, event_type string"
    _ALERTS = "user_id long, previous_id long, event_id long, from_type string, to_type string, ts_us long"

    def __init__(self, folder: JobFolder, allowed: Mapping[str, Sequence[str]]) -> None:
        self._folder = folder
        self._allowed = allowed
        self._alerts = folder.keyed_table(
            "alerts", self._ALERTS, ["user_id", "ts_us", "event_id", "to_type"]
        )
        self._late = folder.versioned("late")
        self._waiting = folder.versioned("waiting")
        self._last_steps = folder.keyed_table("last_steps", self.STEPS, ["user_id"])

    def writer(self, events_df: DataFrame) -> DataStreamWriter:
        """Return the stream writer that validates the transitions in ``events_df``."""
        return time_ordered_sink(
            extract_user_steps(events_df), self._folder, "ts_us", self._check_range
        )

    def alerts(self, *, end_of_input: bool = True) -> DataFrame:
        """Return all alerts raised so far. If ``end_of_input`` is set, validate the buffered events first.

        Those events stay buffered so that their alerts can be corrected if more input arrives with the same timestamp.
        """
        if end_of_input:
            buffered_df = self._waiting.read_latest(self.STEPS)
            self._judge(
                buffered_df, self._last_steps.read(matching=buffered_df), buffered_df
            )
        return self._alerts.read().drop("ts_us")

    def late(self) -> DataFrame:
        """Return the late events, which preceded their user's last validated step when they arrived."""
        return self._late.read(self.STEPS)

    def _check_range(self, new_events_df: DataFrame, version: int) -> None:
        if version < self._last_steps.next_version():
            return
        buffered_df = self._waiting.read_latest(self.STEPS, before=version)
        with cached(new_events_df.unionByName(buffered_df)) as events_df:
            with cached(
                self._last_steps.read(matching=events_df.select("user_id").distinct())
            ) as last_steps_df:
                self._advance(events_df, buffered_df, last_steps_df, version)

    def _advance(
        self,
        events_df: DataFrame,
        buffered_df: DataFrame,
        last_steps_df: DataFrame,
        version: int,
    ) -> None:
        sort_key = struct(*STEP_ORDER)
        should_buffer = col("ts_us") == lit(events_df.agg(F.max("ts_us")).first()[0])
        joined_df = null_safe_join(
            events_df,
            last_steps_df.select("user_id", sort_key.alias("last")),
            ["user_id"],
            "left",
        )
        is_late = (sort_key < col("last")).eqNullSafe(True)
        if version > 0:
            self._late.write(joined_df.filter(is_late).drop("last"), version)
        on_time_df = joined_df.filter(~is_late).drop("last")
        self._judge(
            on_time_df.filter(~should_buffer),
            last_steps_df,
            buffered_df.filter(~should_buffer),
        )
        self._waiting.write(on_time_df.filter(should_buffer).distinct(), version)
        new_last_steps_df = (
            on_time_df.filter(~should_buffer)
            .groupBy("user_id")
            .agg(F.max(sort_key).alias("last"))
        )
        self._last_steps.upsert(new_last_steps_df.select("user_id", "last.*"), version)

    def _judge(
        self,
        events_df: DataFrame,
        last_steps_df: DataFrame,
        previously_validated_df: DataFrame,
    ) -> None:
        alerts_df = find_invalid_transitions(
            events_df.unionByName(last_steps_df), self._allowed
        )
        self._alerts.replace(
            alerts_df,
            among=previously_validated_df.withColumnRenamed("event_type", "to_type"),
        )
