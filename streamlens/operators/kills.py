"""Summaries of the failures (task kills) injected into runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

KILL_KEY = ("run_id", "stage_no", "subtask", "kill_ms")


def summarise_kills(kills_df: DataFrame) -> DataFrame:
    """Return the number of ``kills``, ``first_kill_ms`` and ``last_kill_ms`` for each run with at least one kill."""
    return kills_df.groupBy("run_id").agg(
        count("*").alias("kills"),
        F.min("kill_ms").alias("first_kill_ms"),
        F.max("kill_ms").alias("last_kill_ms"),
    )


def get_distinct_kill_times(kills_df: DataFrame) -> DataFrame:
    """Return the distinct ``kill_ms`` values per run, deduplicating tasks killed at the same time."""
    return kills_df.select("run_id", "kill_ms").distinct()
