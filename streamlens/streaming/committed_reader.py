"""Consume an output topic with read-committed isolation: records are visible only after their transaction commits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, isnotnull, min_by, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from streamlens.operators.joins import null_safe_join
from streamlens.operators.topics import (
    OFFSET_KEY,
    TRANSACTION_KEY,
    decode_output,
    filter_from_offsets,
    filter_decoded_rows,
    transaction_ends,
    filter_visible_rows,
)
from streamlens.sinks.folder import JobFolder
from streamlens.streaming.seen_offsets import offset_dedup_sink


class CommittedReader:
    """A read-committed consumer that timestamps each record when it is read.

    Records in open transactions are buffered in a table until their marker arrives, and are emitted on commit.
    """

    _POSITION = "run_id long, part_no int, log_offset long"
    SEEN = f"{_POSITION}, input_ts long, visible_ms long, seen_ms long"
    _WAITING = f"{_POSITION}, append_ms long, txn_id long, input_ts long"
    _ENDS = "run_id long, part_no int, txn_id long, marker_offset long, outcome string, closed_ms long"

    def __init__(
        self, folder: JobFolder, start_offsets_df: DataFrame, *, wall_clock: bool
    ) -> None:
        """Persist ``start_offsets_df`` on the first start. A resumed reader reuses the stored offsets.

        If ``wall_clock`` is false, as when replaying a dump, ``seen_ms`` equals ``visible_ms``.
        """
        self._seen_ms = (
            unix_millis(current_timestamp()) if wall_clock else col("visible_ms")
        )
        self._folder = folder
        self._starts = folder.publish("start_offsets", start_offsets_df, version=0)
        self._ends = folder.keyed_table("transaction_ends", self._ENDS, TRANSACTION_KEY)
        self._waiting = folder.versioned("waiting")
        self._seen = folder.versioned("seen")

    def writer(self, output_log_df: DataFrame) -> DataStreamWriter:
        """Return the stream writer that consumes ``output_log_df``."""
        return offset_dedup_sink(output_log_df, self._folder, self._read_batch)

    def latencies(self) -> DataFrame:
        """Return all records read so far, with ``latency_ms`` (until read) and ``visible_latency_ms`` (until visible)."""
        created_ms = col("input_ts")
        return self._seen.read(self.SEEN).withColumns(
            {
                "latency_ms": col("seen_ms") - created_ms,
                "visible_latency_ms": col("visible_ms") - created_ms,
            }
        )

    def _read_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        first_marker_exprs = [
            min_by(name, "marker_offset").alias(name)
            for name in ("marker_offset", "outcome", "closed_ms")
        ]
        self._ends.accumulate(transaction_ends(batch_df), first_marker_exprs, batch_id)

        new_records_df = filter_decoded_rows(
            decode_output(filter_from_offsets(batch_df, self._starts))
        ).drop("latency_ms")
        records_df = new_records_df.unionByName(
            self._waiting.read_latest(self._WAITING, before=batch_id)
        )
        # Only a marker in this batch can release a buffered record, so look up just this batch's transactions.
        txn_ends_df = self._ends.read(
            matching=batch_df.select(*TRANSACTION_KEY).dropna().distinct()
        )
        seen_ms = self._seen_ms.alias("seen_ms")
        self._seen.write(
            filter_visible_rows(records_df, txn_ends_df).select(
                *OFFSET_KEY, "input_ts", "visible_ms", seen_ms
            ),
            batch_id,
        )
        self._waiting.write(
            null_safe_join(
                records_df.filter(isnotnull("txn_id")),
                txn_ends_df,
                TRANSACTION_KEY,
                "left_anti",
            ),
            batch_id,
        )
