"""Batch and streaming readers for the test bed's raw tables, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from streamlens import storage
from streamlens.session import get_bytes_per_batch

_TOPIC_SCHEMA = (
    "run_id long, part_no int, log_offset long, append_ms long, payload string"
)
_WORKLOAD_SCHEMA = "batch_size int, queue_length int, cpu_load double"

SCHEMAS = {
    "experiment_runs": "run_id long, experiment_id long, attempt int, start_ms long, config string",
    "kill_records": "run_id long, host string, stage_no int, subtask int, kill_ms long",
    "input_log": _TOPIC_SCHEMA,
    "output_log": f"{_TOPIC_SCHEMA}, txn_id long, marker string",
    "offset_polls": "run_id long, topic string, part_no int, time_ms long, high_offset long",
    "probes": "run_id long, time_ms long, kind string, subject string, reply string",
    "net_snapshots": "run_id long, host string, time_ms long, counters string",
    "log_lines": "run_id long, file_name string, line_no long, line_text string",
    "messages": "seq long, input_ts long, msg_key long, subtask int, arrival_ms long",
    "persons": "person_id long, full_name string, email string, city string, state_code string, joined_at timestamp",
    "auctions": (
        "auction_id long, seller_id long, category int, item_name string, details string, "
        "initial_bid long, reserve_price long, opened_at timestamp, expires_at timestamp"
    ),
    "bids": "auction_id long, bidder_id long, price long, bid_at timestamp, remark string",
    "events": "event_id long, ts timestamp, user_id long, event_type string, value double, props string",
    "work_requests": f"request_id long, request_ms long, {_WORKLOAD_SCHEMA}",
    "work_results": f"request_id long, result_ms long, {_WORKLOAD_SCHEMA}, work_time double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, whole_backlog: bool = False
) -> DataFrame:
    """Stream a table from the beginning, including any files later added to its folder.

    The backlog is split into micro-batches by size so that progress is checkpointed incrementally. Files are
    unordered, however, so an order-sensitive job should set ``whole_backlog`` to read it in one micro-batch
    and commit it by time range with ``time_ordered_sink``.
    """
    path = f"{data_dir}/{name}.parquet"
    if storage.is_file(spark, path):
        # The file stream source accepts a single file only as a glob pattern.
        path = f"{data_dir}/{{{name}.parquet}}"
    rate_limit_options = (
        {} if whole_backlog else {"maxBytesPerTrigger": get_bytes_per_batch(spark)}
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**rate_limit_options)
        .parquet(path)
    )
