"""Populate the input topics of many runs at their target rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    substring_index,
    when,
)

from streamlens.functions.payloads import format_input
from streamlens.operators.configs import parse_pipeline_settings
from streamlens.sinks.tables import VersionedFolder
from streamlens.sources.generators import generate_producer_records
from streamlens.sources.tables import SCHEMAS
from streamlens.storage import materialise

FEED_SCHEMA = f"{SCHEMAS['input_log']}, second_no int"

# Consecutive log records have similar offsets, timestamps and payloads, so use Parquet's delta encoding.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}
# These statistics add per-record write overhead and do not benefit readers of the log.
_REDUCED_STATISTICS_OPTIONS = {
    "parquet.column.statistics.enabled#payload": "false",
    "parquet.size.statistics.enabled": "false",
}


def feed_topics(
    runs: DataFrame,
    log: VersionedFolder,
    *,
    producers: int,
    seconds: int,
    step_seconds: int,
) -> None:
    """Append to ``log`` until it contains the first ``seconds`` of input for every run that reads from a topic.

    Each batch of ``step_seconds`` is committed as one version. Per-run progress is read from the log itself, so
    numbering resumes after a restart without gaps or duplicates.
    """
    topic_runs = parse_pipeline_settings(runs, "graph_only", "rate").filter(
        ~col("graph_only") & (col("rate") >= producers)
    )
    next_second_per_run = (
        log.read(FEED_SCHEMA)
        .groupBy("run_id")
        .agg((F.max("second_no") + 1).alias("next_second"))
    )
    progress = (
        topic_runs.select("run_id", "start_ms", "rate")
        .join(next_second_per_run, "run_id", "left")
        .fillna(0, ["next_second"])
    )
    pending_runs = materialise(progress.filter(col("next_second") < seconds))
    resume_at = pending_runs.agg(coalesce(F.min("next_second"), lit(seconds))).first()[
        0
    ]
    for start in range(resume_at, seconds, step_seconds):
        end = min(start + step_seconds, seconds)
        records = generate_producer_records(
            pending_runs, producers, greatest("next_second", lit(start)), end
        )
        log.commit(
            records.write.format("parquet").options(
                **_DELTA_ENCODING_OPTIONS, **_REDUCED_STATISTICS_OPTIONS
            ),
            log.next_version(),
        )


def stream_feed(log: VersionedFolder) -> DataFrame:
    """Read the feed as a streaming DataFrame with the input topic schema, for use as pipeline input."""
    return log.spark.readStream.schema(SCHEMAS["input_log"]).parquet(log.pattern())


def summarise_feed_by_second(feed: DataFrame) -> DataFrame:
    """Return the record count and the first and last payload per run, producer and second.

    Spark falls back to sort-based aggregation for strings but not for numbers. The payload is therefore parsed
    into its two numeric fields before the aggregation and formatted again afterwards.
    """
    payload = col("payload")
    payload_fields = {
        "input_ts": when(payload.contains(" "), substring_index(payload, " ", 1)).cast(
            "long"
        ),
        "seq": substring_index(payload, " ", -1).cast("long"),
    }
    grouped = feed.withColumns(payload_fields).groupBy(
        "run_id", col("part_no").alias("producer"), "second_no"
    )
    return grouped.agg(
        count("*").alias("n"),
        format_input(*(min_by(name, "log_offset") for name in payload_fields)).alias(
            "first_payload"
        ),
        format_input(*(max_by(name, "log_offset") for name in payload_fields)).alias(
            "last_payload"
        ),
    )
