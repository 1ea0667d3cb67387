"""Validate that each run matched its configuration."""

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators.placement import extract_placements
from streamlens.operators.setup import audit_auction_kills, audit_kills, audit_workers
from streamlens.sources.tables import read_table
from streamlens.storage import materialise


def kill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's recorded kills against its configured kills and its task placement."""
    placements = materialise(extract_placements(read_table(spark, data_dir, "probes")))
    runs = read_table(spark, data_dir, "experiment_runs")
    kills = read_table(spark, data_dir, "kill_records")
    return audit_kills(runs, kills, placements)


def auction_kill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each auction run had exactly one kill, on the task's host, and report the task's final host."""
    runs = read_table(spark, data_dir, "experiment_runs")
    kills = read_table(spark, data_dir, "kill_records")
    return audit_auction_kills(
        runs, kills, extract_placements(read_table(spark, data_dir, "probes"))
    )


def provisioning_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run started with a worker and a standby per task, and report how far the worker count dropped."""
    return audit_workers(
        read_table(spark, data_dir, "experiment_runs"),
        read_table(spark, data_dir, "probes"),
    )
