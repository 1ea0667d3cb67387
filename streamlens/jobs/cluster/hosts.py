"""Task placement before and after a failure."""

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators.placement import (
    find_failovers,
    extract_placements,
    find_unmatched_hosts,
)
from streamlens.sources.tables import read_table
from streamlens.storage import materialise


def task_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host of each stage's subtasks at each probe time from raw cluster responses."""
    return extract_placements(read_table(spark, data_dir, "probes"))


def failover_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the host that each killed task failed over to."""
    placements = materialise(extract_placements(read_table(spark, data_dir, "probes")))
    return find_failovers(read_table(spark, data_dir, "kill_records"), placements)


def standby_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the standby hosts at each probe time, and the hosts that are listed as in use but no longer exist."""
    return find_unmatched_hosts(read_table(spark, data_dir, "probes"))
