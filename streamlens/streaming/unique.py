"""Deduplicate a stream by key, regardless of how often or how far apart duplicates arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from streamlens.operators.joins import null_safe_join, filter_by_recent_keys
from streamlens.sinks.tables import VersionedFolder
from streamlens.storage import cached


def key_dedup_sink(
    stream_df: DataFrame, keys: Sequence[str], target: VersionedFolder
) -> DataStreamWriter:
    """Return a stream writer that appends one row to ``target`` for each key it does not already contain.

    The target doubles as the deduplication state, so nothing is stored twice. Unlike a streaming ``dropDuplicates``,
    this also deduplicates on the map side, so a heavily replayed message does not skew a single task.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = batch_df.dropDuplicates(list(keys))
        if not target.versions():
            target.write(deduped_df, batch_id)
            return
        with cached(deduped_df):
            existing_keys = filter_by_recent_keys(
                target.read(stream_df.schema), deduped_df, keys
            ).select(*keys)
            target.write(
                null_safe_join(deduped_df, existing_keys, keys, "left_anti"), batch_id
            )

    return stream_df.writeStream.foreachBatch(process_batch)
