"""Process a stream in time order, checkpointing progress within a backlog."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from streamlens import storage
from streamlens.functions.numbers import floor_div
from streamlens.session import get_rows_per_commit
from streamlens.sinks.folder import JobFolder
from streamlens.sinks.streams import BatchHandler

_STEPS_PER_BATCH = 1_000_000
_RANGE_COLUMN = "range_no"


def time_ordered_sink(
    stream_df: DataFrame,
    folder: JobFolder,
    time_col: str,
    handler: BatchHandler,
    *,
    span_ms: int | None = None,
) -> DataStreamWriter:
    """Call ``handler`` on consecutive ranges of the integer ``time_col``, each with an increasing commit version.

    Files are unordered, so ``stream_df`` should deliver its whole backlog in one micro-batch. The batch is staged,
    partitioned by range, and each range is processed and marked done in turn, so a restarted job resumes at the next.
    A range spans ``span_ms`` or, by default, holds about ``get_rows_per_commit`` rows. Rows with equal times
    are never split across ranges.
    """
    backlog = folder.versioned("backlog")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_version = batch_id * _STEPS_PER_BATCH
        if span_ms is None:
            target_rows = get_rows_per_commit(folder.spark)
            num_ranges = int(
                folder.remembered(
                    f"ranges/{batch_id}",
                    lambda: str(math.ceil(batch_df.count() / target_rows)),
                )
            )
            if num_ranges <= 1:
                handler(batch_df, first_version)
                return
        if not storage.exists(folder.spark, batch_path := backlog.path_of(batch_id)):
            range_index = (
                floor_div(time_col, span_ms)
                if span_ms
                else _find_range_index(
                    time_col, _compute_range_boundaries(batch_df, time_col, num_ranges)
                )
            )
            partitioned_df = batch_df.withColumn(_RANGE_COLUMN, range_index).hint(
                "rebalance", _RANGE_COLUMN
            )
            backlog.commit(
                partitioned_df.write.format("parquet").partitionBy(_RANGE_COLUMN),
                batch_id,
            )

        range_dirs = [
            name
            for name in storage.list_names(folder.spark, batch_path)
            if name.startswith(_RANGE_COLUMN)
        ]
        for version, range_dir in enumerate(
            sorted(range_dirs, key=lambda name: int(name.partition("=")[2])),
            start=first_version,
        ):
            if not storage.exists(
                folder.spark, done_marker := f"{batch_path}/{range_dir}/_done"
            ):
                handler(
                    folder.spark.read.schema(stream_df.schema).parquet(
                        f"{batch_path}/{range_dir}"
                    ),
                    version,
                )
                storage.write_bytes(folder.spark, done_marker, b"")

    return stream_df.writeStream.foreachBatch(process_batch)


def _compute_range_boundaries(
    df: DataFrame, time_col: str, num_ranges: int
) -> list[float]:
    return sorted(
        set(
            df.approxQuantile(
                time_col,
                [i / num_ranges for i in range(1, num_ranges)],
                0.1 / num_ranges,
            )
        )
    )


def _find_range_index(
    time_col: str, boundaries: Sequence[float], base_index: int = 0
) -> Column:
    """Build a binary search expression for ``base_index`` plus the number of ``boundaries`` below ``time_col``."""
    if not boundaries:
        return lit(base_index)
    mid = len(boundaries) // 2
    upper_branch = _find_range_index(
        time_col, boundaries[mid + 1 :], base_index + mid + 1
    )
    return when(
        col(time_col) <= boundaries[mid],
        _find_range_index(time_col, boundaries[:mid], base_index),
    ).otherwise(upper_branch)
