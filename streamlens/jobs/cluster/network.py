"""Network traffic of active and standby hosts."""

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators.network import (
    compute_byte_rates,
    with_series_name,
    parse_counters,
    sum_traffic_by_stage,
)
from streamlens.operators.placement import get_first_task_per_host
from streamlens.sinks.folder import JobFolder
from streamlens.sinks.reports import publish_series
from streamlens.sources.tables import read_table


def network_report_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    interface: str = "eth0"
) -> DataFrame:
    """Build time series of bytes received and sent for each task host and standby host from interface snapshots.

    Writes one tab-separated ``report`` per run and series. Malformed counters are left blank.
    """
    counters = parse_counters(read_table(spark, data_dir, "net_snapshots"), interface)
    series = with_series_name(
        counters, get_first_task_per_host(read_table(spark, data_dir, "probes"))
    )
    columns = {"TIME": "time_ms", "RX": "rx", "TX": "tx"}
    folder = JobFolder(spark, out_dir, "network_report")
    return publish_series(
        folder, series, columns, order=["time_ms"], by=["run_id", "series"]
    )


def network_rates(
    spark: SparkSession, data_dir: str, *, interface: str = "eth0"
) -> DataFrame:
    """Compute each host's receive and send rates from its byte counters, handling gaps and counter resets."""
    return compute_byte_rates(
        parse_counters(read_table(spark, data_dir, "net_snapshots"), interface)
    )


def network_by_stage(
    spark: SparkSession, data_dir: str, *, interface: str = "eth0"
) -> DataFrame:
    """Aggregate traffic by stage, with standby hosts as stage -1, to show the network overhead of standbys."""
    counters = parse_counters(read_table(spark, data_dir, "net_snapshots"), interface)
    return sum_traffic_by_stage(
        counters, get_first_task_per_host(read_table(spark, data_dir, "probes"))
    )
