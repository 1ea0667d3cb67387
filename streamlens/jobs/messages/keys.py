"""Jobs for key-based routing and for analysing key cardinality and skew."""

from pyspark.sql import DataFrame, SparkSession

from streamlens.functions.keys import partition_for_key
from streamlens.operators.keyed import (
    active_keys,
    sketch_frequent_keys,
    hot_keys,
    compute_subtask_load,
)
from streamlens.sinks.folder import JobFolder
from streamlens.sinks.streams import foreach_batch_sink
from streamlens.sources.tables import read_table, stream_table
from streamlens.streaming.runner import run_queries


def route_by_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, targets: int = 5
) -> DataFrame:
    """Write messages to a fixed number of target partitions, routing all messages with the same key to the same one.

    Each task writes directly to the partition directories. There is no shuffle, so hot keys do not cause stragglers.
    """
    routed = read_table(spark, data_dir, "messages").select(
        "seq",
        "input_ts",
        "msg_key",
        "subtask",
        partition_for_key("msg_key", targets).alias("target_no"),
    )
    return JobFolder(spark, out_dir, "route_by_key").publish(
        "targets", routed, by=["target_no"]
    )


def stage_load_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    subtasks: int = 400,
    keys_per_subtask: int = 1000,
    depth: int = 8,
) -> DataFrame:
    """Measure message and key skew across subtasks at each stage in a chain of re-keying stages."""
    return compute_subtask_load(
        read_table(spark, data_dir, "messages"), subtasks, keys_per_subtask, depth
    )


def active_keys_approx(
    spark: SparkSession, data_dir: str, *, interval_ms: int = 5000
) -> DataFrame:
    """Estimate the active and cumulative distinct key counts per checkpoint interval, for sizing checkpoints."""
    return active_keys(read_table(spark, data_dir, "messages"), interval_ms)


def hot_keys_approx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    hot_share: float = 0.01,
    count_error: float = 0.001,
) -> DataFrame:
    """Find the keys that account for at least ``hot_share`` of a stream, using a fixed-size frequency sketch."""
    folder = JobFolder.resumable(
        spark, out_dir, "hot_keys", hot_share=hot_share, count_error=count_error
    )
    sketch = sketch_frequent_keys(
        stream_table(spark, data_dir, "messages"), hot_share, count_error
    )
    snapshots = folder.versioned("summary")
    run_queries(
        folder, summary=foreach_batch_sink(sketch, snapshots.write, mode="complete")
    )
    return hot_keys(snapshots.read_latest(sketch.schema), hot_share, count_error)
