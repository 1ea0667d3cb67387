"""A file-backed output topic that measurement jobs can read like any other topic dump."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from streamlens.operators.joins import null_safe_join
from streamlens.operators.ordered import with_row_number
from streamlens.operators.topics import PARTITION
from streamlens.sinks.folder import JobFolder
from streamlens.sources.tables import SCHEMAS
from streamlens.storage import cached


class StoredTopic:
    """An append-only log with the ``output_log`` schema and contiguous, zero-based offsets per partition."""

    def __init__(self, folder: JobFolder, name: str) -> None:
        self._log = folder.versioned(name)
        self._ends = folder.keyed_table(
            "high_offsets", "run_id long, part_no int, high_offset long", PARTITION
        )

    def append(self, records_df: DataFrame, version: int) -> None:
        """Append (``run_id``, ``part_no``, ``append_ms``, ``payload``) records in ``log_offset`` order.

        Appending the same version again is a no-op. Offsets for a large partition are assigned by multiple tasks.
        """
        numbered_df = with_row_number(records_df, PARTITION, ["log_offset"], "place")
        base_offset = coalesce("high_offset", lit(0))
        offset = base_offset + col("place") - 1
        null_txn_cols = lit(None).cast("long").alias("txn_id"), lit(None).cast(
            "string"
        ).alias("marker")
        # Records with a null offset sort first but are not written, so on their own they do not advance the high offset.
        counts_df = records_df.groupBy(*PARTITION).agg(
            count("*").alias("places"), count("log_offset").alias("written")
        )
        with cached(counts_df.filter("written > 0")) as appended_counts_df:
            high_offsets_df = self._ends.read(matching=appended_counts_df)
            output_df = null_safe_join(
                numbered_df, high_offsets_df, PARTITION, "left"
            ).select(
                *PARTITION,
                offset.alias("log_offset"),
                "append_ms",
                "payload",
                *null_txn_cols
            )
            self._log.write(output_df, version)
            new_offsets_df = null_safe_join(
                appended_counts_df, high_offsets_df, PARTITION, "left"
            ).withColumn("high_offset", base_offset + col("places"))
            self._ends.upsert(new_offsets_df, version)

    def read(self) -> DataFrame:
        """Return all records appended so far."""
        return self._log.read(SCHEMAS["output_log"])
