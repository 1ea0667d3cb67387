"""Shared file system utilities. Neither this module nor the rest of the library ever deletes a file."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from streamlens.session import is_local

SHARED_FOLDER_CONF = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temporary folder if it is unset."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_CONF, None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF} to a folder that all executors share"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="streamlens-"))
    return spark_context.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/streamlens/{label}-{uuid.uuid4().hex}"
    )


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back, so the result survives executor loss.

    This also gives Spark accurate size statistics. A small result of a large input can then be broadcast
    up front, avoiding an unnecessary shuffle of the other side of a join.
    """
    path = make_unique_path(rows.sparkSession, "scratch")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context, for reuse across several writes. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path for ``path``, or ``None`` if it is in a store such as HDFS."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of the direct children of ``folder``, or nothing if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        yield from (
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_or_create_text(
    spark: SparkSession, path: str, compose: Callable[[], str]
) -> str:
    """Read the small text file at ``path``, first creating it from ``compose()`` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        staging_path = f"{path}-{uuid.uuid4().hex}"
        write_bytes(spark, staging_path, compose().encode())
        rename(spark, staging_path, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents. Do nothing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Commit a completed file or folder by renaming it to ``target``, which must not exist."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(
            f"could not commit {target}; is another job writing to the same folder?"
        )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
