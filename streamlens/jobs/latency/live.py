"""Streaming jobs that measure latency as records are appended to the topics."""

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators.delivery import (
    union_message_observations,
    get_first_observations,
    latency_breakdown,
)
from streamlens.operators.latency import (
    aggregate_latency_per_second,
    latency_merge_aggregates,
)
from streamlens.operators.topics import (
    MESSAGE_KEY,
    PARTITION,
    OFFSET_KEY,
    decode_output,
    get_end_offsets,
    filter_decoded_rows,
)
from streamlens.sinks.folder import JobFolder
from streamlens.sources.tables import read_table, stream_table
from streamlens.streaming.committed_reader import CommittedReader
from streamlens.streaming.runner import run_queries, run_to_table
from streamlens.streaming.seen_offsets import offset_dedup_sink

_LATENCY_SERIES_SCHEMA = "run_id long, part_no int, second_ms long, n long, min_latency long, mean_latency double, max_latency long"


def live_latency_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the output topic and maintain per-second latency statistics for each partition in the ``series`` table."""
    folder = JobFolder.resumable(spark, out_dir, "live_latency")
    series_table = folder.keyed_table(
        "series", _LATENCY_SERIES_SCHEMA, [*PARTITION, "second_ms"]
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        series_table.accumulate(
            aggregate_latency_per_second(batch_df), latency_merge_aggregates(), batch_id
        )

    decoded = filter_decoded_rows(
        decode_output(stream_table(spark, data_dir, "output_log"))
    )
    run_queries(
        folder,
        series=offset_dedup_sink(
            decoded.select(*OFFSET_KEY, "append_ms", "latency_ms"), folder, merge_batch
        ),
    )
    return series_table.read()


def live_visibility_latency(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    attach_after_ms: int | None = 0
) -> DataFrame:
    """Tail the output topic as a read-committed consumer and measure each record's latency when it becomes visible.

    On a stored dump, the consumer attaches ``attach_after_ms`` after the start of each run and reads each record
    as soon as it is committed. With ``None``, it skips all existing records and measures new ones using wall-clock
    time; ``visible_latency_ms`` is then the latency that a consumer with no lag would have measured.
    """
    folder = JobFolder.resumable(
        spark, out_dir, "live_visibility_latency", attach_after_ms=attach_after_ms
    )
    starting_offsets = get_end_offsets(
        read_table(spark, data_dir, "output_log"), attach_after_ms
    )
    reader = CommittedReader(
        folder, starting_offsets, wall_clock=attach_after_ms is None
    )
    run_queries(
        folder, reader=reader.writer(stream_table(spark, data_dir, "output_log"))
    )
    return reader.latencies()


def latency_breakdown_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match the input and output streams to split each message's latency into time before and after ingestion."""
    folder = JobFolder.resumable(spark, out_dir, "latency_breakdown")
    observations = union_message_observations(
        stream_table(spark, data_dir, "input_log"),
        stream_table(spark, data_dir, "output_log"),
    )
    return run_to_table(
        folder,
        "latencies",
        latency_breakdown(get_first_observations(observations)),
        MESSAGE_KEY,
    ).read()
