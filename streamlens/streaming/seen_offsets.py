"""Deduplicate topic records by offset across all micro-batches, with no time limit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_or, col, isnull, row_number
from pyspark.sql.streaming import DataStreamWriter

from streamlens.functions.offsets import bitmap_bit_mask, bitmap_word_index
from streamlens.operators.joins import null_safe_join
from streamlens.operators.topics import PARTITION
from streamlens.session import get_broadcast_threshold
from streamlens.sinks.folder import JobFolder
from streamlens.sinks.streams import BatchHandler
from streamlens.storage import cached

_BYTES_PER_VALUE = 8


def deduplicate_by_offset(
    job_folder: JobFolder, handler: BatchHandler, partition: Sequence[str] = PARTITION
) -> BatchHandler:
    """Wrap ``handler`` so that it receives cached, deduplicated rows. Parse payloads first to keep rows narrow.

    ``dropDuplicates`` would store a state entry for every row ever read. This stores one bit per offset and
    joins a batch only to the few bitmasks it shares with earlier batches. The bitmasks are committed after
    ``handler`` returns, so a replayed batch yields the same rows, or is skipped if it already completed.
    """
    word_keys = [*partition, "word"]
    is_new = isnull("seen") | (
        col("seen").bitwiseAND(bitmap_bit_mask("log_offset")) == 0
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        with cached(_deduplicate_by_bitmask_word(batch_df, word_keys)) as deduped_df:
            batch_masks = deduped_df.groupBy(*word_keys).agg(
                bit_or(bitmap_bit_mask("log_offset")).alias("seen")
            )
            state_table = job_folder.keyed_table(
                "seen_offsets", batch_masks.schema, word_keys
            )
            if state_table.next_version() == 0:
                deduped_df.count()  # Materialize the cache so that concurrent writes do not each compute it
                handler(deduped_df.select(*batch_df.columns), version)
                state_table.upsert(batch_masks, version)
            elif version >= state_table.next_version():
                with cached(batch_masks), cached(
                    state_table.read(matching=batch_masks)
                ) as stored_masks:
                    # Once its size is known, a small set of bitmasks is broadcast, which avoids a shuffle. A large set
                    # needs a shuffle join, which would rerun for every output unless its result is cached.
                    estimated_bytes = (
                        stored_masks.count()
                        * len(stored_masks.columns)
                        * _BYTES_PER_VALUE
                    )
                    new_df = (
                        null_safe_join(deduped_df, stored_masks, word_keys, "left")
                        .filter(is_new)
                        .select(*batch_df.columns)
                    )
                    if estimated_bytes <= get_broadcast_threshold(
                        batch_df.sparkSession
                    ):
                        handler(new_df, version)
                    else:
                        with cached(new_df):
                            new_df.count()
                            handler(new_df, version)
                    all_masks = stored_masks.unionByName(batch_masks)
                    state_table.upsert(
                        all_masks.groupBy(*word_keys).agg(bit_or("seen").alias("seen")),
                        version,
                    )

    return process_batch


def offset_dedup_sink(
    topic_df: DataFrame,
    job_folder: JobFolder,
    handler: BatchHandler,
    partition: Sequence[str] = PARTITION,
) -> DataStreamWriter:
    """Return a stream writer that passes each micro-batch through ``deduplicate_by_offset`` to ``handler``."""
    return topic_df.writeStream.foreachBatch(
        deduplicate_by_offset(job_folder, handler, partition)
    )


def _deduplicate_by_bitmask_word(df: DataFrame, word_keys: Sequence[str]) -> DataFrame:
    """Drop duplicate rows and add the bitmap ``word`` index column.

    The 64 offsets of a word land in one partition, so aggregating its bitmask needs no second shuffle. ``distinct``
    alone would spread them across partitions, and after the repartition it would hold every row in two hash
    tables at once.
    """
    indexed_df = df.withColumn("word", bitmap_word_index("log_offset")).repartition(
        *word_keys
    )
    dedup_window = Window.partitionBy(*indexed_df.columns).orderBy("log_offset")
    return (
        indexed_df.withColumn("_copy", row_number().over(dedup_window))
        .filter("_copy = 1")
        .drop("_copy")
    )
