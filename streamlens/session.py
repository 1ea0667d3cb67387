"""Spark session setup and accessors for the settings that the library uses."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

BLOCK_WIDTH_CONF = "spark.streamlens.blockWidth"
BYTES_PER_BATCH_CONF = "spark.streamlens.bytesPerBatch"
ROWS_PER_COMMIT_CONF = "spark.streamlens.rowsPerCommit"
INTERVAL_MS_CONF = "spark.streamlens.intervalMs"

DEFAULT_INTERVAL_MS = 5000

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_DEFAULT_BLOCK_WIDTH = 1 << 18
_DEFAULT_BYTES_PER_TASK = 128 << 20
_DEFAULT_ROWS_PER_TASK = 4_000_000


def build_session(
    app_name: str = "streamlens", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and resources come from ``spark-submit`` or ``settings``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def continuous_mode(
    spark: SparkSession, interval_ms: int | None = DEFAULT_INTERVAL_MS
) -> AbstractContextManager[None]:
    """Return a context in which streaming jobs run continuously and checkpoint every ``interval_ms``.

    A job blocks until its queries, which are listed in ``spark.streams.active``, are stopped.
    """
    return default_settings(
        spark, {} if interval_ms is None else {INTERVAL_MS_CONF: interval_ms}
    )


def get_trigger_interval(spark: SparkSession) -> int | None:
    """Return the trigger interval in milliseconds, or ``None`` if streams should stop after the available input."""
    interval_ms = spark.conf.get(INTERVAL_MS_CONF, None)
    return None if interval_ms is None else int(interval_ms)


def driver_side_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context that caps partition discovery parallelism.

    Use it when reading tables partitioned by run. Otherwise Spark launches one listing task per directory.
    """
    return default_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_task_count(
                spark
            )
        },
    )


def get_block_width(spark: SparkSession) -> int:
    """Return the maximum range of offsets, line numbers or milliseconds of one series that a single task sorts."""
    return int(spark.conf.get(BLOCK_WIDTH_CONF, str(_DEFAULT_BLOCK_WIDTH)))


def get_bytes_per_batch(spark: SparkSession) -> int:
    """Return the number of bytes of stored input that a stream reads per micro-batch."""
    return int(
        spark.conf.get(BYTES_PER_BATCH_CONF, None)
        or _DEFAULT_BYTES_PER_TASK * get_task_count(spark)
    )


def get_rows_per_commit(spark: SparkSession) -> int:
    """Return the number of backlog rows that an order-dependent job processes per commit."""
    return int(
        spark.conf.get(ROWS_PER_COMMIT_CONF, None)
        or _DEFAULT_ROWS_PER_TASK * get_task_count(spark)
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, which is negative if broadcasting is disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for steps that adaptive execution cannot size: generated rows, files, streaming state."""
    if configured := spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    # On a cluster, some executors may not have registered yet, so use Spark's default as a lower bound.
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)))
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
