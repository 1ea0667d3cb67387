"""Parse the raw text telemetry collected during runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from streamlens.operators.commits import (
    GROUP_PARTITION_KEY,
    get_latest_actions,
    filter_commits,
    parse_commit_lines,
)
from streamlens.operators.metrics import parse_metrics
from streamlens.operators.network import parse_counters
from streamlens.operators.probes import PROBE_TIME_KEY
from streamlens.sinks.folder import JobFolder
from streamlens.sinks.streams import exactly_once_sink, upsert_sink
from streamlens.sources.tables import read_table, stream_table
from streamlens.storage import materialise
from streamlens.streaming.runner import run_queries


def ingest_commit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the commit dumps into the full offset commit history of every consumer group."""
    return filter_commits(parse_commit_lines(read_table(spark, data_dir, "log_lines")))


def committed_offsets_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each consumer group's current offsets into the ``offsets`` table from a stream of commit lines.

    The highest line number takes precedence, regardless of arrival order. A delete removes the row and is retained
    as a tombstone, so an older commit cannot restore it. Unrecognised lines are written to ``quarantine``.
    """
    folder = JobFolder.resumable(spark, out_dir, "committed_offsets")
    lines = parse_commit_lines(stream_table(spark, data_dir, "log_lines"))
    latest_actions = get_latest_actions(lines)
    offsets_table = folder.keyed_table(
        "offsets", latest_actions.drop("action").schema, GROUP_PARTITION_KEY
    )
    unrecognised_lines = lines.filter(isnull("action")).select(
        "run_id", "line_no", "line_text"
    )
    run_queries(
        folder,
        offsets=upsert_sink(
            latest_actions, offsets_table, delete_if=col("action") == "delete"
        ),
        quarantine=exactly_once_sink(unrecognised_lines, folder.path("quarantine")),
    )
    return offsets_table.read()


def ingest_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse metric responses into the ``metrics`` table, labelled by operator, subtask and statistic.

    Responses without a valid value get a null ``reading`` and are also written to ``quarantine``.
    """
    folder = JobFolder(spark, out_dir, "ingest_metrics")
    metrics = materialise(parse_metrics(read_table(spark, data_dir, "probes")))
    folder.publish(
        "quarantine",
        metrics.filter(isnull("reading")).select(
            *PROBE_TIME_KEY, "kind", "subject", "raw_reply"
        ),
    )
    return folder.publish("metrics", metrics.drop("raw_reply"))


def ingest_net_counters(
    spark: SparkSession, data_dir: str, *, interface: str = "eth0"
) -> DataFrame:
    """Parse interface snapshots into cumulative bytes received and sent per host."""
    return parse_counters(read_table(spark, data_dir, "net_snapshots"), interface)
