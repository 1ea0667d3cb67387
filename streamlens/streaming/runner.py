"""Run streaming queries that can be stopped at any time and resumed from the checkpoints in their job folder."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamlens.session import default_settings, get_task_count, get_trigger_interval
from streamlens.sinks.folder import JobFolder
from streamlens.sinks.streams import exactly_once_sink, upsert_sink
from streamlens.sinks.tables import KeyedTable

_STATE_STORE = "spark.sql.streaming.stateStore"

# Keep state on disk instead of the heap, checkpoint only the changelog, and use one state store per join, not four.
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def start(
    folder: JobFolder,
    name: str,
    writer: DataStreamWriter,
    interval_ms: int | None = None,
) -> StreamingQuery:
    """Start or resume the query whose offsets and state are checkpointed under ``name``.

    If ``interval_ms`` is set, the query triggers and checkpoints at that interval until it is stopped. Otherwise
    it processes the currently available input and terminates.
    """
    trigger = (
        {"availableNow": True}
        if interval_ms is None
        else {"processingTime": f"{interval_ms} milliseconds"}
    )
    # A query copies the session configuration when it starts.
    with default_settings(
        folder.spark,
        _STATE_DEFAULTS
        | {"spark.sql.shuffle.partitions": get_task_count(folder.spark)},
    ):
        return (
            writer.option("checkpointLocation", folder.path(f"checkpoints/{name}"))
            .trigger(**trigger)
            .start()
        )


def run_queries(folder: JobFolder, **writers: DataStreamWriter) -> None:
    """Run the named queries concurrently until they have processed all currently available input.

    Inside ``continuous_mode`` they run until they are stopped. If one fails, all are stopped.
    """
    with ExitStack() as stack:
        queries = []
        for name, writer in writers.items():
            queries.append(
                start(folder, name, writer, get_trigger_interval(folder.spark))
            )
            stack.callback(queries[-1].stop)
        while queries:
            queries = [query for query in queries if not _has_terminated(query)]


def run_to_files(folder: JobFolder, name: str, stream_df: DataFrame) -> DataFrame:
    """Append a stream to the output ``name`` with exactly-once semantics and return the full output."""
    run_queries(folder, **{name: exactly_once_sink(stream_df, folder.path(name))})
    return folder.spark.read.schema(stream_df.schema).parquet(folder.path(name))


def run_to_table(
    folder: JobFolder, name: str, aggregates_df: DataFrame, keys: Sequence[str]
) -> KeyedTable:
    """Upsert a streaming aggregation into the keyed table ``name`` and return the table."""
    table = folder.keyed_table(name, aggregates_df.schema, keys)
    run_queries(folder, **{name: upsert_sink(aggregates_df, table)})
    return table


def finalise_windows(
    folder: JobFolder, windows_df: DataFrame, keys: Sequence[str], end_of_input: bool
) -> DataFrame:
    """At the end of the input, replace the contents of the keyed table ``windows`` with ``windows_df`` and return them.

    Allowed lateness is unbounded, so no window is final before the input ends. Until then, provisional results are
    returned without being written. If more input arrives later, only the windows it changes are written.
    """
    if not end_of_input:
        return windows_df
    table = folder.keyed_table("windows", windows_df.schema, keys)
    table.replace(windows_df)
    return table.read()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], None]]
) -> None:
    """Run independent writes concurrently, since running small ones sequentially underutilises the cluster."""
    with ThreadPoolExecutor(len(actions)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            future.result()


def _has_terminated(query: StreamingQuery) -> bool:
    try:
        return query.awaitTermination(timeout=1)
    except StreamingQueryException as exc:
        # Stopping a query cancels its batch handler's jobs, which Spark may then report as a handler failure.
        if f"{query.runId}] was stopped" not in str(exc):
            raise
        return True
