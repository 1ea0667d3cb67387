"""Maintain a table of output stalls that stays correct when rows arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from streamlens.operators.delivery import ACTIVITY_KEY, activity, stalls
from streamlens.operators.joins import null_safe_join
from streamlens.operators.topics import PARTITION
from streamlens.sinks.folder import JobFolder
from streamlens.storage import cached


class StallDetector:
    """Recomputes stalls for the partitions in each micro-batch and retracts any that late rows invalidate."""

    STALLS = "run_id long, part_no int, from_ms long, until_ms long, stall_ms long"
    _ACTIVITY = "run_id long, part_no int, bucket long, first_ms long, last_ms long"

    def __init__(self, job_folder: JobFolder, stall_ms: int) -> None:
        self._stall_ms = stall_ms
        self._activity = job_folder.keyed_table(
            "activity", self._ACTIVITY, ACTIVITY_KEY
        )
        self._stalls = job_folder.keyed_table(
            "stalls", self.STALLS, [*PARTITION, "from_ms"]
        )

    def writer(self, output_log: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates the stalls table from ``output_log``."""
        return output_log.drop("payload").writeStream.foreachBatch(self._revise)

    def stalls(self) -> DataFrame:
        """Return the stalls detected in the rows processed so far."""
        return self._stalls.read()

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        time_range_aggs = [
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
        ]
        with cached(activity(batch_df, self._stall_ms)) as batch_activity:
            affected_partitions = batch_activity.select(*PARTITION).distinct()
            combined_activity = self._activity.read(
                matching=affected_partitions
            ).unionByName(batch_activity)
            with cached(
                combined_activity.groupBy(*ACTIVITY_KEY).agg(*time_range_aggs)
            ) as buckets:
                self._stalls.replace(
                    stalls(buckets, self._stall_ms), among=affected_partitions
                )
                self._activity.upsert(
                    null_safe_join(
                        buckets,
                        batch_activity.select(*ACTIVITY_KEY),
                        ACTIVITY_KEY,
                        "left_semi",
                    ),
                    batch_id,
                )
