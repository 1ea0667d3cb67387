"""Recovery metrics: the size and duration of a kill's impact on a run's throughput and latency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, struct, when

from streamlens.functions.numbers import floor_div, to_decimal
from streamlens.operators.joins import null_safe_join, range_join
from streamlens.operators.kills import (
    KILL_KEY,
    get_distinct_kill_times,
    summarise_kills,
)
from streamlens.operators.ordered import as_of_join, with_previous
from streamlens.operators.throughput import with_growth
from streamlens.operators.topics import PARTITION


def with_time_since_first_kill(
    df: DataFrame, kills: DataFrame, time_col: str = "time_ms", how: str = "inner"
) -> DataFrame:
    """Add ``since_ms``, the time since the run's first kill. Use ``how="left"`` to keep runs without kills."""
    joined = null_safe_join(
        df, summarise_kills(kills).select("run_id", "first_kill_ms"), ["run_id"], how
    )
    return joined.withColumn("since_ms", col(time_col) - col("first_kill_ms")).drop(
        "first_kill_ms"
    )


def measure_kill_impact(
    kills: DataFrame,
    rates: DataFrame,
    baseline_ms: int,
    horizon_ms: int,
    recovery_percent: int,
) -> DataFrame:
    """Compute each kill's baseline (mean rate before it), minimum rate after it, and recovery time.

    Recovery time runs from the kill until the rate reaches ``recovery_percent`` of the baseline. Only rates at or
    after the minimum qualify, since buffered output can initially mask a failure.
    """
    kill_time_key = ["run_id", "kill_ms"]
    time, rate = col("time_ms"), col("rate")
    rates_in_range = range_join(
        rates,
        get_distinct_kill_times(kills),
        ["run_id"],
        time="time_ms",
        anchor_time="kill_ms",
        before_ms=baseline_ms,
        after_ms=horizon_ms,
    )

    # Window partitions are bounded: a kill has at most one rate per millisecond of its time range.
    kill_window = Window.partitionBy(*kill_time_key)
    rate_before = when(time <= col("kill_ms"), rate)
    post_kill_sample = when(
        time > col("kill_ms"), struct(rate.alias("min_rate"), time.alias("min_ms"))
    )
    rates_with_stats = rates_in_range.withColumns(
        {
            "sum_before": F.sum(to_decimal(rate_before, 19)).over(kill_window),
            "n_before": count(rate_before).over(kill_window),
            "dip": F.min(post_kill_sample).over(kill_window),
        }
    )

    baseline_sum = col("sum_before")
    is_recovered = (baseline_sum > 0) & (
        to_decimal(rate, 19) * (col("n_before") * 100)
        >= baseline_sum * recovery_percent
    )
    impact = rates_with_stats.groupBy(*kill_time_key, "dip.min_rate", "dip.min_ms").agg(
        avg(rate_before).alias("baseline"),
        (
            F.min(when(is_recovered & (time >= col("dip.min_ms")), time))
            - col("kill_ms")
        ).alias("recovery_ms"),
    )
    return null_safe_join(kills, impact, kill_time_key, "left").select(
        *KILL_KEY, "baseline", "min_rate", "min_ms", "recovery_ms"
    )


def classify_partition_stalls(
    polls: DataFrame, kills: DataFrame, horizon_ms: int, stall_ms: int
) -> DataFrame:
    """Classify runs by whether ``none``, ``some`` or ``all`` partitions stalled for ``stall_ms`` after the first kill."""
    post_kill_polls = with_time_since_first_kill(polls, kills).filter(
        col("since_ms").between(0, horizon_ms)
    )
    stalls = post_kill_polls.groupBy(*PARTITION, "high_offset").agg(
        (F.max("time_ms") - F.min("time_ms")).alias("held_ms")
    )
    longest_stalls = stalls.groupBy(*PARTITION).agg(F.max("held_ms").alias("held_ms"))
    per_run = longest_stalls.groupBy("run_id").agg(
        count("*").alias("n_parts"),
        count_if(col("held_ms") >= stall_ms).alias("stalled"),
        F.max("held_ms").alias("longest_ms"),
    )
    stalled_count = col("stalled")
    stall_scope = (
        when(stalled_count == 0, "none")
        .when(stalled_count == col("n_parts"), "all")
        .otherwise("some")
    )
    return per_run.withColumn("spread", stall_scope)


def find_longest_stalls(polls: DataFrame, kills: DataFrame) -> DataFrame:
    """Return each run's ``stall_ms``: the longest gap between a partition's offset increases ending after the first kill."""
    increases = (
        with_growth(polls).filter(col("growth") > 0).select(*PARTITION, "time_ms")
    )
    gaps = with_time_since_first_kill(
        with_previous(increases, PARTITION, ["time_ms"], {"rose_ms": "time_ms"}), kills
    )
    post_kill_gaps = gaps.filter((col("since_ms") > 0) & isnotnull("rose_ms"))
    return post_kill_gaps.groupBy("run_id").agg(
        F.max(col("time_ms") - col("rose_ms")).alias("stall_ms")
    )


def compute_rollback_time(kills: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return the last completed checkpoint at each kill time, with the ``rollback_ms`` of work done since it started."""
    completed = checkpoints.filter(col("outcome") == "completed").select(
        "run_id",
        (col("started_ms") + col("duration_ms")).alias("completed_ms"),
        "checkpoint_no",
        "size_bytes",
        "started_ms",
    )
    restore_points = as_of_join(
        get_distinct_kill_times(kills),
        completed,
        ["run_id"],
        time="kill_ms",
        fact_time="completed_ms",
    )
    rollback_ms = (col("kill_ms") - col("started_ms")).alias("rollback_ms")
    return restore_points.select(
        "run_id", "kill_ms", "checkpoint_no", "size_bytes", rollback_ms
    )


def compute_recovery_curves(
    rates: DataFrame, kills: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compute the min, mean and max throughput across each experiment's runs for each second since the first kill."""
    second_no = floor_div("since_ms", 1000).alias("second_no")
    per_second_rates = (
        with_time_since_first_kill(rates, kills)
        .groupBy("run_id", second_no)
        .agg(avg("rate").alias("level"))
    )
    return (
        null_safe_join(
            per_second_rates, runs.select("run_id", "experiment_id"), ["run_id"]
        )
        .groupBy("experiment_id", "second_no")
        .agg(
            count("*").alias("runs"),
            F.min("level").alias("min_rate"),
            avg("level").alias("mean_rate"),
            F.max("level").alias("max_rate"),
        )
    )


def summarise_runs(
    runs: DataFrame, kills: DataFrame, rates: DataFrame, latencies: DataFrame
) -> DataFrame:
    """Summarise each run's kills, its throughput and latency before and after the first kill, and its idle time after."""
    is_after_kill = (col("since_ms") > 0).eqNullSafe(True)
    throughput = (
        with_time_since_first_kill(rates, kills, how="left")
        .groupBy("run_id")
        .agg(
            avg(when(~is_after_kill, col("rate"))).alias("rate_before"),
            avg(when(is_after_kill, col("rate"))).alias("rate_after"),
            F.sum(when(is_after_kill & (col("growth") == 0), col("elapsed_ms"))).alias(
                "idle_ms"
            ),
        )
    )
    latency = (
        with_time_since_first_kill(latencies, kills, "append_ms", how="left")
        .groupBy("run_id")
        .agg(
            avg(when(~is_after_kill, col("latency_ms"))).alias("latency_before"),
            F.max(when(is_after_kill, col("latency_ms"))).alias("latency_peak"),
        )
    )
    return (
        runs.select("run_id")
        .join(
            summarise_kills(kills).select(
                "run_id", "kills", col("first_kill_ms").alias("kill_ms")
            ),
            "run_id",
            "left",
        )
        .join(throughput, "run_id", "left")
        .join(latency, "run_id", "left")
        .fillna(0, ["kills", "idle_ms"])
    )
