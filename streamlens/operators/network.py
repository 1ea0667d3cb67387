"""Host network traffic, derived from snapshots of cumulative interface counters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    greatest,
    isnotnull,
    lit,
    when,
)

from streamlens.functions.numbers import counter_rate
from streamlens.functions.text import parse_interface_counters
from streamlens.operators.joins import null_safe_join
from streamlens.operators.ordered import with_previous
from streamlens.operators.rows import with_columns_evaluated_once

HOST_KEY = ("run_id", "host")
STANDBY_STAGE = -1

_COUNTERS = ("rx", "tx")


def parse_counters(snapshots_df: DataFrame, interface: str) -> DataFrame:
    """Parse each snapshot's cumulative bytes received (``rx``) and sent (``tx``). Both are null if either is invalid."""
    parsed_df = with_columns_evaluated_once(
        snapshots_df, **parse_interface_counters(col("counters"), interface)
    )
    return parsed_df.select(*HOST_KEY, "time_ms", *_COUNTERS)


def compute_byte_rates(counters_df: DataFrame) -> DataFrame:
    """Compute bytes per second since each host's previous valid snapshot. The rate is null after a counter reset."""
    rates = (
        counter_rate(col(f"{name}_step"), col("time_ms_step")).alias(f"{name}_rate")
        for name in _COUNTERS
    )
    return _with_deltas(counters_df).select(*HOST_KEY, "time_ms", *rates)


def with_series_name(counters_df: DataFrame, tasks_df: DataFrame) -> DataFrame:
    """Add a ``series`` name to each snapshot, based on the host's task, or on the host name for standby hosts."""
    task_series = concat_ws("-", lit("network"), "stage_no", "subtask")
    series = when(isnotnull("stage_no"), task_series).otherwise(
        concat(lit("network-standby-"), "host")
    )
    return null_safe_join(counters_df, tasks_df, HOST_KEY, "left").select(
        *HOST_KEY, "time_ms", series.alias("series"), *_COUNTERS
    )


def sum_traffic_by_stage(counters_df: DataFrame, tasks_df: DataFrame) -> DataFrame:
    """Sum the bytes received and sent per stage. Hosts without a task are assigned to ``STANDBY_STAGE``."""
    byte_totals = (
        F.sum(greatest(f"{name}_step", lit(0))).alias(name) for name in _COUNTERS
    )
    per_host_df = _with_deltas(counters_df).groupBy(*HOST_KEY).agg(*byte_totals)
    with_stage_df = per_host_df.join(tasks_df, list(HOST_KEY), "left").fillna(
        STANDBY_STAGE, ["stage_no"]
    )
    return with_stage_df.groupBy("run_id", "stage_no").agg(
        count("*").alias("hosts"),
        *(F.sum(name).alias(f"{name}_bytes") for name in _COUNTERS),
    )


def _with_deltas(counters_df: DataFrame) -> DataFrame:
    """Return the valid snapshots with time and counter deltas from the host's previous valid snapshot."""
    value_cols = ("time_ms", *_COUNTERS)
    valid_df = counters_df.filter(isnotnull("rx"))
    lagged_df = with_previous(
        valid_df,
        HOST_KEY,
        ["time_ms"],
        {f"previous_{name}": name for name in value_cols},
    )
    return lagged_df.withColumns(
        {f"{name}_step": col(name) - col(f"previous_{name}") for name in value_cols}
    )
