"""Partitioned text output that scales to hundreds of thousands of files."""

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from streamlens import storage

# Match the folder naming of ``partitionBy`` so that Spark's partition discovery can read the values back.
_RESERVED_PATH_CHARS = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def write_lines(lines: DataFrame, by: Sequence[str], staging: str) -> None:
    """Write the ``line`` column to one file per Spark partition and ``by`` value. Partitions must be sorted on ``by``.

    The write is not atomic, so ``staging`` should be a new folder that the caller renames afterwards.

    On a mounted file system, Hadoop spawns a ``chmod`` process for every file and folder unless its native library
    is available. That costs far more than writing a small file, so on such file systems tasks write files directly.
    """
    spark = lines.sparkSession
    local_path = storage.mounted_path(spark, staging)
    if local_path is None:
        lines.select(*by, "line").write.partitionBy(*by).options(
            **_COMMITTER_V2_OPTIONS
        ).text(staging)
        return
    if storage.exists(spark, staging):
        raise FileExistsError(staging)
    storage.make_folder(spark, staging)
    _build_write_plan(lines, by, local_path).write.format("noop").mode("append").save(
        staging
    )
    storage.write_bytes(spark, f"{staging}/_SUCCESS", b"")


def _build_write_plan(lines: DataFrame, by: Sequence[str], root: str) -> DataFrame:
    """Return a DataFrame that writes the files when evaluated and reports each task's count in ``files``.

    Executors do not need this library installed.
    """

    def format_partition_dir(column: str, value: bytes | None) -> str:
        text = value.decode(errors="replace") if value else _DEFAULT_PARTITION_NAME
        return f"{column}=" + _RESERVED_PATH_CHARS.sub(
            lambda match: f"%{ord(match[0]):02X}", text
        )

    def iter_keyed_lines(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, bytes]]:
        for batch in batches:
            *key_arrays, line_array = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            yield from zip(zip(*key_arrays), line_array)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not os.path.isdir(root):
            raise FileNotFoundError(f"{root} is not mounted on every executor")
        task_context, file_count = TaskContext.get(), 0
        for partition_values, group in groupby(
            iter_keyed_lines(batches), itemgetter(0)
        ):
            folder = os.path.join(
                root, *map(format_partition_dir, by, partition_values)
            )
            os.makedirs(folder, exist_ok=True)
            # Every task attempt renames its completed file to the same name, so retries do not duplicate lines.
            temp_path = f"{folder}/.attempt-{task_context.taskAttemptId()}"
            with open(temp_path, "wb") as file:
                file.writelines(map(itemgetter(1), group))
            os.replace(temp_path, f"{folder}/part-{task_context.partitionId():05}.txt")
            file_count += 1
        yield pa.record_batch({"files": [file_count]})

    columns = [
        *(col(name).cast("string") for name in by),
        concat_ws("", "line", lit("\n")),
    ]
    encoded_df = lines.select(*(column.cast("binary") for column in columns)).toDF(
        *by, "line"
    )
    return encoded_df.mapInArrow(write_partition, "files long")
