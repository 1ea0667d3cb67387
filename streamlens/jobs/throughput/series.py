"""Jobs that compute throughput time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.models.phases import segment_rate_phases
from streamlens.operators.throughput import (
    OUTPUT_TOPIC,
    compute_output_rates,
    compute_partition_rates,
    filter_polls_by_topic,
    records_per_second,
    build_throughput_table,
    union_topic_arrivals,
)
from streamlens.operators.topics import PARTITION, collect_run_partitions
from streamlens.sinks.folder import JobFolder
from streamlens.sinks.reports import publish_throughput_report
from streamlens.sources.tables import read_table, stream_table
from streamlens.streaming.runner import run_queries
from streamlens.streaming.seen_offsets import offset_dedup_sink

_LIVE_SERIES_SCHEMA = "run_id long, second_ms long, records_in long, records_out long"


def throughput_report_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each run's total and per-partition throughput from the polled offsets of the output topic.

    Writes one tab-separated ``report`` per run.
    """
    folder = JobFolder(spark, out_dir, "throughput_report")
    polls = filter_polls_by_topic(
        read_table(spark, data_dir, "offset_polls"), OUTPUT_TOPIC
    )
    return publish_throughput_report(
        folder, build_throughput_table(polls), collect_run_partitions(polls)
    )


def partition_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate between consecutive polls for every input and output partition, in long format."""
    return compute_partition_rates(read_table(spark, data_dir, "offset_polls"))


def live_throughput_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream both topics and maintain each run's per-second input and output record counts in the ``series`` table."""
    folder = JobFolder.resumable(spark, out_dir, "live_throughput")
    series_table = folder.keyed_table(
        "series", _LIVE_SERIES_SCHEMA, ["run_id", "second_ms"]
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        sum_exprs = [
            F.sum(col_name).alias(col_name)
            for col_name in ("records_in", "records_out")
        ]
        series_table.accumulate(records_per_second(batch_df), sum_exprs, batch_id)

    arrivals = union_topic_arrivals(
        stream_table(spark, data_dir, "input_log"),
        stream_table(spark, data_dir, "output_log"),
    )
    run_queries(
        folder,
        series=offset_dedup_sink(
            arrivals, folder, merge_batch, partition=["is_input", *PARTITION]
        ),
    )
    return series_table.read()


def throughput_phases(
    spark: SparkSession, data_dir: str, *, max_cuts: int = 4
) -> DataFrame:
    """Segment each run's throughput into piecewise-constant phases, such as steady state, outage and catch-up."""
    return segment_rate_phases(
        compute_output_rates(read_table(spark, data_dir, "offset_polls")), max_cuts
    )
