"""Jobs that read and validate topic dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from streamlens.functions.numbers import div
from streamlens.operators.topics import (
    compute_high_offsets_by_tick,
    check_offset_integrity,
    read_output,
    transactions,
)
from streamlens.session import get_block_width, get_task_count
from streamlens.sinks.folder import JobFolder
from streamlens.sources.tables import read_table


def committed_read(
    spark: SparkSession, data_dir: str, *, committed: bool = True
) -> DataFrame:
    """Read the output topic, excluding the records of aborted and open transactions.

    With ``committed=False`` those records are included, and only the transaction markers are filtered out.
    """
    return read_output(read_table(spark, data_dir, "output_log"), committed=committed)


def transaction_commits_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract every transaction of the output topic with its size, outcome and duration, and write them by run."""
    transactions_df = transactions(read_table(spark, data_dir, "output_log"))
    # A small run is written to one file; a run with many partitions or transactions is split across write tasks.
    repartitioned_df = transactions_df.repartition(
        get_task_count(spark),
        "run_id",
        div("part_no", 16),
        div("txn_id", get_block_width(spark)),
    )
    return JobFolder(spark, out_dir, "transactions").publish(
        "transactions", repartitioned_df, by=["run_id"]
    )


def log_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both topic dumps for duplicate rows, missing offsets, empty payloads and partition skew."""
    inputs = read_table(spark, data_dir, "input_log").withColumn(
        "log_name", lit("input")
    )
    outputs = read_table(spark, data_dir, "output_log").withColumn(
        "log_name", lit("output")
    )
    return check_offset_integrity(
        inputs.unionByName(outputs, allowMissingColumns=True), by=["log_name"]
    )


def offsets_as_of(
    spark: SparkSession, data_dir: str, *, tick_ms: int = 1000
) -> DataFrame:
    """Reconstruct every output partition's high offset at each tick from the topic dump, including idle ticks."""
    return compute_high_offsets_by_tick(
        read_table(spark, data_dir, "output_log"), tick_ms
    )
