"""Throughput metrics computed from polls of each topic partition's end offset.

A partition is polled at most once per millisecond, so its time series is bounded by the run's duration, regardless
of record volume. Plain window functions are therefore sufficient here, and the polls are sorted only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from streamlens.functions.numbers import (
    div,
    floor_to_multiple,
    truncated_mean,
    truncated_rate,
    to_decimal,
)
from streamlens.operators.joins import null_safe_join
from streamlens.operators.ordered import with_steady_state_flag
from streamlens.operators.topics import (
    OFFSET_KEY,
    drop_transaction_markers,
    collect_run_partitions,
)

# The names of the topics that a job under test reads and writes.
INPUT_TOPIC = "benchmark-input"
OUTPUT_TOPIC = "benchmark-output"


def filter_polls_by_topic(polls: DataFrame, topic: str) -> DataFrame:
    """Return the polls of ``topic``, dropping the topic column."""
    return polls.filter(col("topic") == topic).drop("topic")


def with_growth(polls: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Add ``previous_ms``, the partition's previous poll time, and the offset ``growth`` since then (0 for the first poll)."""
    poll_window = Window.partitionBy(*by, "part_no").orderBy("time_ms")
    growth = coalesce(col("high_offset") - lag("high_offset").over(poll_window), lit(0))
    return polls.withColumns(
        {"previous_ms": lag("time_ms").over(poll_window), "growth": growth}
    )


def compute_partition_rates(polls: DataFrame) -> DataFrame:
    """Compute the records per second appended to each topic partition between its consecutive polls."""
    elapsed_ms = col("time_ms") - col("previous_ms")
    deltas = with_growth(polls, ["run_id", "topic"]).filter(isnotnull("previous_ms"))
    rate = truncated_rate("growth", elapsed_ms).alias("rate")
    return deltas.select(
        "run_id",
        "topic",
        "part_no",
        "time_ms",
        elapsed_ms.alias("elapsed_ms"),
        "growth",
        rate,
    )


def compute_total_rates(
    polls: DataFrame, by: Sequence[str] = ("run_id",), extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``growth`` across all partitions, ``elapsed_ms`` and ``rate`` per series and poll time, except the first.

    The rate is truncated after summing. ``extra`` holds additional aggregates over the polls that share a timestamp.
    """
    totals = (
        with_growth(polls, by)
        .groupBy(*by, "time_ms")
        .agg(F.sum("growth").alias("growth"), *extra)
    )
    elapsed_ms = col("time_ms") - lag("time_ms").over(
        Window.partitionBy(*by).orderBy("time_ms")
    )
    intervals = totals.withColumn("elapsed_ms", elapsed_ms).filter(
        isnotnull("elapsed_ms")
    )
    return intervals.withColumn("rate", truncated_rate("growth", "elapsed_ms"))


def compute_output_rates(polls: DataFrame) -> DataFrame:
    """Apply ``compute_total_rates`` to each run's output topic."""
    return compute_total_rates(filter_polls_by_topic(polls, OUTPUT_TOPIC))


def build_throughput_table(polls: DataFrame) -> DataFrame:
    """Return one topic's total ``throughput`` and its ``part_rates`` in partition order, with 0 for unpolled partitions."""
    polled_partitions = collect_list(struct("part_no", "growth")).alias("polled")
    total_rates = null_safe_join(
        compute_total_rates(polls, extra=[polled_partitions]),
        collect_run_partitions(polls),
        ["run_id"],
    )
    missing_partitions = transform(
        array_except("partitions", "polled.part_no"),
        lambda part_no: struct(
            part_no.alias("part_no"), lit(0).cast("long").alias("growth")
        ),
    )
    all_partitions = sort_array(concat("polled", missing_partitions))
    partition_rates = transform(
        all_partitions,
        lambda partition: truncated_rate(partition["growth"], "elapsed_ms"),
    )
    return total_rates.select(
        "run_id",
        "time_ms",
        col("rate").alias("throughput"),
        partition_rates.alias("part_rates"),
    )


def active_mean() -> Column:
    """Return an aggregate over ``compute_total_rates`` output: the truncated mean of the untruncated positive rates.

    Decimal arithmetic makes the sum independent of row order. The mean is rounded before it is
    truncated, so that precision loss cannot push a whole-number mean down to the integer below.
    """
    rate = to_decimal(to_decimal("growth", 19) * 1000, 22) / to_decimal(
        "elapsed_ms", 15
    )
    return F.round(avg(when(col("growth") > 0, rate)), 14).cast("long")


def compute_active_means(polls: DataFrame) -> DataFrame:
    """Compute the number of rate samples, the number of positive ones, and the ``active_mean`` per run and topic."""
    series_key = ["run_id", "topic"]
    means = (
        compute_total_rates(polls, series_key)
        .groupBy(*series_key)
        .agg(
            count("*").alias("ticks"),
            count_if(col("growth") > 0).alias("active_ticks"),
            active_mean().alias("active_mean"),
        )
    )
    return (
        polls.select(*series_key)
        .distinct()
        .join(means, series_key, "left")
        .fillna(0, ["ticks", "active_ticks"])
    )


def compute_peak_loads(
    polls: DataFrame, span_ms: int, num_spans: int, load_percents: Sequence[int]
) -> DataFrame:
    """Compute each run's ``peak``, the highest ``active_mean`` of its first ``num_spans`` spans, and test loads relative to it."""
    starts = polls.groupBy("run_id").agg(F.min("time_ms").alias("first_ms"))
    span = div(col("time_ms") - col("first_ms") - 1, span_ms)
    rates = (
        null_safe_join(compute_total_rates(polls), starts, ["run_id"])
        .withColumn("span", span)
        .filter(col("span") < num_spans)
    )
    means = (
        rates.groupBy("run_id", "span")
        .agg(active_mean().alias("mean"))
        .filter(isnotnull("mean"))
    )
    peaks = means.groupBy("run_id").agg(F.max("mean").alias("peak"))
    loads = peaks.select(
        "run_id", explode(lit(list(load_percents))).alias("load_percent"), "peak"
    )
    return loads.withColumn(
        "test_load", col("peak").cast("double") * col("load_percent") / 100
    )


def compute_attempt_means(
    rates: DataFrame, runs: DataFrame, skip_first: int, skip_last: int
) -> DataFrame:
    """Compute each run's truncated mean rate, excluding the first ``skip_first`` and last ``skip_last`` samples."""
    flagged_rates = with_steady_state_flag(
        rates.select("run_id", "time_ms", "rate"),
        ["run_id"],
        ["time_ms"],
        skip_first,
        skip_last,
    )
    means = (
        flagged_rates.filter("steady")
        .groupBy("run_id")
        .agg(count("*").alias("samples"), truncated_mean("rate").alias("run_mean"))
    )
    return (
        runs.select("run_id", "experiment_id")
        .join(means, "run_id", "left")
        .fillna(0, ["samples"])
    )


def compute_experiment_means(attempt_means: DataFrame) -> DataFrame:
    """Compute each experiment's truncated, unweighted mean from the output of ``compute_attempt_means``."""
    return attempt_means.groupBy("experiment_id").agg(
        truncated_mean("run_mean").alias("experiment_mean")
    )


def union_topic_arrivals(input_log: DataFrame, output_log: DataFrame) -> DataFrame:
    """Union the offset key and arrival second of both topics' data rows, flagged by ``is_input``. Supports streaming."""

    def select_arrivals(log: DataFrame, is_input: bool) -> DataFrame:
        return log.select(
            lit(is_input).alias("is_input"),
            *OFFSET_KEY,
            floor_to_multiple("append_ms", 1000).alias("second_ms")
        )

    return select_arrivals(input_log, True).unionByName(
        select_arrivals(drop_transaction_markers(output_log), False)
    )


def records_per_second(arrivals: DataFrame) -> DataFrame:
    """Count each run's input and output records per second from ``union_topic_arrivals``. Deduplicate ``arrivals`` first."""
    counts = count_if("is_input").alias("records_in"), count_if(~col("is_input")).alias(
        "records_out"
    )
    return arrivals.groupBy("run_id", "second_ms").agg(*counts)
