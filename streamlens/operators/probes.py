"""Parsing of probes, the raw responses to cluster status requests made during a run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from streamlens.operators.rows import with_columns_evaluated_once

PROBE_TIME_KEY = ("run_id", "time_ms")
"""Identifies a cluster snapshot: all probes of one run that share a timestamp."""


def parse_probe_replies(probes: DataFrame, *kinds: str, **fields: Column) -> DataFrame:
    """Return deduplicated probes of the given kinds, replacing each reply with the ``fields`` parsed from it."""
    parsed = with_columns_evaluated_once(
        probes.filter(col("kind").isin(*kinds)), **fields
    )
    return parsed.select(*PROBE_TIME_KEY, "kind", "subject", *fields).distinct()
