"""Synthetic load generators. Values are derived from a sequence number, so rows do not depend on partitioning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, unix_millis, when

from streamlens.functions.keys import subtask_local_key, rekey_large_keyspace
from streamlens.functions.numbers import Operand, div, to_column
from streamlens.functions.payloads import format_input
from streamlens.operators.rows import spread


def generate_messages(runs_df: DataFrame, seconds: int) -> DataFrame:
    """Generate ``seconds`` of load for each run, using one interleaved counter per source subtask.

    ``runs_df`` must contain ``start_ms``, ``rate``, ``parallelism``, ``keys_per_part`` and ``shuffle``.
    Its columns are preserved, and ``seq``, ``subtask``, ``input_ts`` and ``msg_key`` are added.
    ``msg_key`` is null if the key overflows 64 bits.
    """
    sequence_df = spread(runs_df, "seq", 0, col("rate") * seconds - 1)
    return sequence_df.withColumns(
        {
            "input_ts": col("start_ms") + div(col("seq") * 1000, "rate"),
            **_subtask_and_key("parallelism", "keys_per_part", col("shuffle")),
        }
    )


def rate_source(
    spark: SparkSession,
    rows_per_second: int | None,
    *,
    parallelism: int = 1,
    keys_per_part: int = 1000,
    shuffle: bool = True,
    rows_per_batch: int = 1_000_000,
) -> DataFrame:
    """Return an unbounded message stream at ``rows_per_second``.

    If the rate is ``None``, emit ``rows_per_batch`` rows per micro-batch, as fast as they are consumed.
    """
    if rows_per_second is None:
        reader = spark.readStream.format("rate-micro-batch").option(
            "rowsPerBatch", rows_per_batch
        )
        created_at = current_timestamp()
    else:
        reader = spark.readStream.format("rate").option(
            "rowsPerSecond", rows_per_second
        )
        created_at = col("timestamp")
    rate_df = reader.option("numPartitions", parallelism).load()
    sequence_df = rate_df.select(
        col("value").alias("seq"), unix_millis(created_at).alias("input_ts")
    )
    key_cols = _subtask_and_key(parallelism, keys_per_part, lit(shuffle))
    return sequence_df.withColumns({**key_cols, "arrival_ms": col("input_ts")})


def generate_producer_records(
    runs_df: DataFrame, num_producers: int, first_second: Operand, end_second: int
) -> DataFrame:
    """Generate each run's input topic records from ``first_second`` (inclusive) to ``end_second`` (exclusive).

    The run's ``rate`` is split evenly across producers and the remainder is dropped. Each producer writes to the
    partition matching its index and uses every ``num_producers``-th sequence number, so the numbers are unique.
    """
    producer_rate = div("rate", num_producers)
    total_rate = producer_rate * num_producers
    sequence_df = spread(
        runs_df,
        "seq",
        to_column(first_second) * total_rate,
        total_rate * end_second - 1,
    )
    offset = div("seq", num_producers)
    created_ms = col("start_ms") + div(offset * 1000, producer_rate)
    return sequence_df.select(
        "run_id",
        (col("seq") % num_producers).cast("int").alias("part_no"),
        offset.alias("log_offset"),
        created_ms.alias("append_ms"),
        format_input(created_ms, "seq").alias("payload"),
        div(offset, producer_rate).cast("int").alias("second_no"),
    )


def _subtask_and_key(
    parallelism: Operand, keys_per_part: Operand, shuffle: Column
) -> dict[str, Column]:
    subtask = col("seq") % to_column(parallelism)
    shuffled_key = rekey_large_keyspace("seq", parallelism, keys_per_part)
    key = when(shuffle, shuffled_key).otherwise(
        subtask_local_key("seq", subtask, keys_per_part)
    )
    return {"subtask": subtask.cast("int"), "msg_key": key}
