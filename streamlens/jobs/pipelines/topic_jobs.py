"""Jobs that read the input topic. Each writes malformed payloads, with their raw text, to ``quarantine``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from streamlens.operators.topics import decode_input, malformed
from streamlens.operators.windows import SlidingWindow
from streamlens.plans.configured import plan_replays, replay_runs
from streamlens.plans.pipeline import Pipeline, PipelineJob
from streamlens.sinks.folder import JobFolder
from streamlens.sources.tables import read_table, stream_table
from streamlens.storage import materialise


def keyed_map_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    depth: int = 2,
    keyspace: int = 1000,
) -> DataFrame:
    """Stream the input topic through stateful re-keying stages and write each message as JSON, exactly once.

    Returns the written records: each message's position in the input, its final key and its payload.
    """
    return _run_topic_job(spark, data_dir, out_dir, Pipeline(depth, keyspace))


def forward_map_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    keyspace: int = 1000,
) -> DataFrame:
    """Stream the input topic to an at-least-once JSON sink, with no shuffle and no state.

    Returns the written messages, deduplicated.
    """
    pipeline = Pipeline(keyspace=keyspace, keyed=False, exactly_once=False)
    return _run_topic_job(spark, data_dir, out_dir, pipeline).drop("msg_key").distinct()


def keyed_window_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    depth: int = 2,
    keyspace: int = 1000,
    size_ms: int = 1000,
    slide_ms: int = 100,
    end_of_input: bool = True,
) -> DataFrame:
    """Stream the input topic through re-keying stages and keep each key's latest message per event-time window.

    The window is the last of the ``depth`` stages. Late messages are never dropped, so results are only written
    at the end of the input. Pass ``end_of_input=False`` to persist the open windows and resume later with more data.
    """
    pipeline = Pipeline(depth, keyspace, window=SlidingWindow(size_ms, slide_ms))
    return _run_topic_job(spark, data_dir, out_dir, pipeline, end_of_input).drop(
        "payload"
    )


def forward_window_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    keyspace: int = 1000,
    size_ms: int = 1000,
    slide_ms: int = 100,
    end_of_input: bool = True,
) -> DataFrame:
    """Stream the input topic and keep each run's latest message across all keys per sliding event-time window."""
    pipeline = Pipeline(
        keyspace=keyspace, keyed=False, window=SlidingWindow(size_ms, slide_ms)
    )
    return _run_topic_job(spark, data_dir, out_dir, pipeline, end_of_input).drop(
        "msg_key", "payload"
    )


def processing_time_window_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    depth: int = 1,
    keyspace: int = 1000,
    size_ms: int = 1000,
    slide_ms: int = 100,
    end_of_input: bool = True,
) -> DataFrame:
    """Keep each key's latest message per sliding processing-time window.

    Processing time is the micro-batch timestamp, so a restart never reassigns or double-counts a message.
    There is no late data in processing time, so under ``continuous_mode`` each window is written as it ends.
    """
    pipeline = Pipeline(
        depth, keyspace, window=SlidingWindow(size_ms, slide_ms), clock="processing"
    )
    return _run_topic_job(spark, data_dir, out_dir, pipeline, end_of_input).drop(
        "payload"
    )


def configured_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay each run's input through its configured pipeline and write the output partitioned by run.

    Runs that cannot be replayed are listed in ``not_started`` with the reason.
    """
    folder = JobFolder(spark, out_dir, "configured")
    input_log = read_table(spark, data_dir, "input_log")
    plans = materialise(plan_replays(read_table(spark, data_dir, "experiment_runs")))
    folder.publish(
        "not_started",
        plans.filter(isnotnull("problem")).select("run_id", "config", "problem"),
    )
    folder.publish(
        "quarantine", malformed(decode_input(input_log, keyspace=1)).distinct()
    )
    # Rebalance so that a small run is written as one file and a large run is split across many write tasks.
    return folder.publish(
        "output",
        replay_runs(input_log, plans).hint("rebalance", "run_id"),
        by=["run_id"],
    )


def _run_topic_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    pipeline: Pipeline,
    end_of_input: bool = True,
) -> DataFrame:
    job = PipelineJob(
        pipeline, JobFolder.resumable(spark, out_dir, "topic_job", **vars(pipeline))
    )
    return job.run(
        stream_table(spark, data_dir, "input_log"), end_of_input=end_of_input
    )
