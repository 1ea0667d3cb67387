"""Estimate each run's baseline latency by iteratively removing outliers (sigma clipping).

The retained records always form a contiguous latency range. Each pass aggregates a run's range into a bounded
number of equal-width bins, and one task clips those bins for as long as the bounds fall between bins.
When a bound falls inside a bin, the next pass re-bins the narrower range at a finer resolution. Typical
latencies get one bin per value and converge in a single pass. All clipping decisions use exact integer arithmetic.
"""

import math
import sys
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from streamlens.functions.numbers import ceil_div, floor_to_multiple, to_decimal
from streamlens.operators.joins import null_safe_join
from streamlens.session import get_block_width
from streamlens.storage import materialise

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CLIPPING_STATE_SCHEMA = (
    "run_id long, n long, rounds long, low long, high long, "
    "settled boolean, kept long, baseline_ms double, spread_ms double"
)
_MIN_BINS = 16


def sigma_clipped_baselines(latencies: DataFrame, sigmas: int = 3) -> DataFrame:
    """Return latency statistics per run after clipping until all are within ``sigmas`` standard deviations of the mean."""
    if sigmas < 1:
        raise ValueError(
            "clipping at less than one standard deviation could remove every record"
        )
    histogram = materialise(latencies.groupBy("run_id", "latency_ms").count())
    pending = histogram.groupBy("run_id").agg(
        F.sum("count").alias("n"),
        lit(0).alias("rounds"),
        F.min("latency_ms").alias("low"),
        F.max("latency_ms").alias("high"),
    )
    converged = None
    while True:
        bins = _bin_latencies(
            histogram, pending.select("run_id", "n", "rounds", "low", "high")
        )
        state = materialise(
            bins.groupBy("run_id").applyInArrow(
                lambda run_bins: _sigma_clip_run(run_bins, sigmas),
                _CLIPPING_STATE_SCHEMA,
            )
        )
        newly_converged = state.filter("settled")
        pending = state.filter(~col("settled"))
        converged = (
            newly_converged
            if converged is None
            else converged.unionByName(newly_converged)
        )
        if pending.isEmpty():
            rounds = col("rounds").cast("int")
            ceiling = col("high").alias("ceiling_ms")
            return converged.select(
                "run_id", "n", "kept", rounds, "baseline_ms", "spread_ms", ceiling
            )


def _bin_latencies(histogram: DataFrame, ranges: DataFrame) -> DataFrame:
    """Aggregate each run's retained latencies into equal-width bins.

    Sums are relative to the bin's ``base`` so they fit a decimal, and are cast to strings for parsing as Python integers.
    """
    max_bins = max(get_block_width(histogram.sparkSession), _MIN_BINS)
    bin_width = ceil_div(col("high") - col("low") + 1, max_bins)
    in_range = null_safe_join(histogram, ranges, ["run_id"]).filter(
        col("latency_ms").between(col("low"), col("high"))
    )
    offset = to_decimal(col("latency_ms") - col("base"), 19)
    return (
        in_range.withColumn("base", floor_to_multiple("latency_ms", bin_width))
        .groupBy("run_id", "n", "rounds", "base")
        .agg(
            F.sum("count").alias("count"),
            F.sum(offset * col("count")).cast("string").alias("offsets"),
            F.sum(offset * offset * col("count")).cast("string").alias("squares"),
            F.min("latency_ms").alias("lowest"),
            F.max("latency_ms").alias("highest"),
        )
    )


def _sigma_clip_run(run_bins: pa.Table, sigmas: int) -> pa.Table:
    """Clip one run's bins until convergence, or until a clipping bound falls inside a bin."""
    sorted_bins = run_bins.sort_by("base")
    bins = {
        name: sorted_bins[name].to_numpy().tolist() for name in sorted_bins.column_names
    }
    bin_mins = bins["lowest"]
    bin_maxes = bins["highest"]
    rounds = bins["rounds"][0]
    prefix_sums = _cumulative_moments(bins)
    start, end = 0, len(bin_mins)
    while True:
        count, total, sum_squares = (
            prefix[end] - prefix[start] for prefix in prefix_sums
        )
        scaled_variance = count * sum_squares - total**2
        scaled_margin = math.isqrt(sigmas**2 * scaled_variance)
        low = max(bin_mins[start], -((scaled_margin - total) // count))
        high = min(bin_maxes[end - 1], (total + scaled_margin) // count)
        converged = (low, high) == (bin_mins[start], bin_maxes[end - 1])
        rounds += not converged
        start, end = bisect_left(bin_maxes, low), bisect_right(bin_mins, high)
        if converged or bin_mins[start] < low or bin_maxes[end - 1] > high:
            state = {"rounds": rounds, "low": low, "high": high, "settled": converged}
            stats = {
                "kept": count,
                "baseline_ms": total / count,
                "spread_ms": math.sqrt(scaled_variance) / count,
            }
            return pa.Table.from_pylist(
                [{"run_id": bins["run_id"][0], "n": bins["n"][0]} | state | stats]
            )


def _cumulative_moments(bins: dict[str, list]) -> list[list[int]]:
    """Return prefix sums over the bins, starting at zero, of the latency count, sum and sum of squares."""
    bin_stats = zip(
        bins["count"],
        bins["base"],
        map(int, bins["offsets"]),
        map(int, bins["squares"]),
    )
    moments = [
        (
            count,
            count * base + offset_sum,
            count * base**2 + 2 * base * offset_sum + offset_sum_squares,
        )
        for count, base, offset_sum, offset_sum_squares in bin_stats
    ]
    return [list(accumulate(column, initial=0)) for column in zip(*moments)]
