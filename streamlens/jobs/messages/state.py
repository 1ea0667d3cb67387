"""Stateful processing and enrichment jobs for message streams."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from streamlens.functions.numbers import div
from streamlens.operators.keyed import enrich, compute_slot_states, compute_state_sizes
from streamlens.operators.windows import latest_per_key
from streamlens.sinks.folder import JobFolder
from streamlens.sinks.streams import exactly_once_sink, upsert_sink
from streamlens.sources.tables import read_table, stream_table
from streamlens.streaming.keyed_state import StatefulMap
from streamlens.streaming.runner import run_queries, run_to_files, run_to_table


def _to_epoch_seconds(now_ms: Column) -> Column:
    return div(now_ms, 1000).alias("now_s")


def replay_stable_enrich(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    derive: Callable[[Column], Column] = _to_epoch_seconds,
) -> DataFrame:
    """Enrich each streamed message with a random number, the processing time and a value derived from that time.

    Each message is written exactly once, with values that are stable across restarts. ``derive`` returns a named column.
    """
    messages = stream_table(spark, data_dir, "messages").select(
        "seq", "input_ts", "msg_key"
    )
    folder = JobFolder.resumable(spark, out_dir, "enrich", derive=derive)
    return run_to_files(folder, "enriched", enrich(messages, derive))


def latest_per_key_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest message per key into a table, from a stream that may contain late and replayed rows."""
    latest = latest_per_key(stream_table(spark, data_dir, "messages"), ["msg_key"])
    return run_to_table(
        JobFolder.resumable(spark, out_dir, "latest_per_key"),
        "latest",
        latest,
        ["msg_key"],
    ).read()


def keyed_stateful_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rewrite_probability: float = 0.0001,
    keyspace: int = 400_000,
) -> DataFrame:
    """Stream messages through a stateful map that writes state on a key's first message and rarely rewrites it.

    Each message is written exactly once, with the current counters for its key and its next key.
    """
    folder = JobFolder.resumable(
        spark,
        out_dir,
        "keyed_stateful_map",
        keyspace=keyspace,
        rewrites=rewrite_probability,
    )
    stage = StatefulMap(folder, keyspace, rewrite_probability)
    run_queries(
        folder,
        stage=stage.writer(
            stream_table(spark, data_dir, "messages", whole_backlog=True)
        ),
    )
    return stage.output()


def slot_stateful_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rewrite_probability: float = 0.0001,
    slots: int = 1000,
) -> DataFrame:
    """Maintain and return each subtask's numbered state slots, writing messages unchanged to ``output``."""
    folder = JobFolder.resumable(
        spark, out_dir, "slot_stateful_map", slots=slots, rewrites=rewrite_probability
    )
    messages = stream_table(spark, data_dir, "messages")
    slot_states = compute_slot_states(messages, slots, rewrite_probability)
    slots_table = folder.keyed_table("slots", slot_states.schema, ["subtask", "slot"])
    run_queries(
        folder,
        slots=upsert_sink(slot_states, slots_table),
        output=exactly_once_sink(messages, folder.path("output")),
    )
    return slots_table.read()


def state_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the keyed state size in bytes for each subtask of a run's first stage, under both budgeting methods."""
    return compute_state_sizes(
        read_table(spark, data_dir, "input_log"),
        read_table(spark, data_dir, "experiment_runs"),
    )
