"""Split throughput series into constant-rate phases using greedy binary segmentation.

With cumulative sums, the gain of a split depends only on its own row and the boundaries of its phase. Each
iteration therefore scores all candidate splits of all runs in parallel, without collecting any series.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    lag,
    lit,
    max_by,
    row_number,
    struct,
)

from streamlens.functions.numbers import to_decimal
from streamlens.operators.joins import null_safe_join
from streamlens.operators.ordered import RunningAggregate, with_running_aggregates
from streamlens.storage import materialise

_RELATIVE_TOLERANCE = 1e-12


def segment_rate_phases(rates: DataFrame, max_splits: int) -> DataFrame:
    """Return each run's phases after up to ``max_splits`` splits, each chosen to reduce the squared error most."""
    running_aggs = {
        "place": RunningAggregate(F.sum, lit(1)),
        "total": RunningAggregate(F.sum, col("rate")),
    }
    materialised_rates = materialise(rates.select("run_id", "time_ms", "rate"))
    series = materialise(
        with_running_aggregates(
            materialised_rates, ["run_id"], ["time_ms"], running_aggs
        )
    )
    phase_ends = materialised_rates.groupBy("run_id").agg(
        count("*").alias("place"), F.sum("rate").alias("total")
    )
    for _ in range(max_splits):
        phase_ends = materialise(
            phase_ends.unionByName(
                _find_best_splits(_with_phase_bounds(series, phase_ends))
            )
        )
    return (
        _with_phase_bounds(series, phase_ends)
        .groupBy("run_id", "phase_no")
        .agg(
            F.min("time_ms").alias("first_ms"),
            F.max("time_ms").alias("last_ms"),
            count("*").alias("n"),
            avg("rate").alias("mean_rate"),
        )
    )


def _with_phase_bounds(series: DataFrame, phase_ends: DataFrame) -> DataFrame:
    """Add the row number (``place``) and running ``total`` just before each row's phase and at its end."""
    run_window = Window.partitionBy("run_id").orderBy("place")
    phases = phase_ends.select(
        "run_id",
        row_number().over(run_window).alias("phase_no"),
        lag("place", 1, 0).over(run_window).alias("start_place"),
        lag("total", 1, 0).over(run_window).alias("start_total"),
        col("place").alias("end_place"),
        col("total").alias("end_total"),
    )
    is_in_phase = (col("place") > col("start_place")) & (
        col("place") <= col("end_place")
    )
    return null_safe_join(series, phases, ["run_id"]).filter(is_in_phase)


def _find_best_splits(series_with_bounds: DataFrame) -> DataFrame:
    """Return, per run, the earliest row after which a split has the highest gain, if any gain is positive.

    The gain is ``imbalance**2 / weight``, where the imbalance is zero if both sides have the same mean.
    """
    n_left = col("place") - col("start_place")
    n_right = col("end_place") - col("place")
    left_sum = col("total") - col("start_total")
    right_sum = col("end_total") - col("total")
    splits = series_with_bounds.select(
        "run_id",
        "place",
        "total",
        (to_decimal(left_sum, 19) * n_right - to_decimal(right_sum, 19) * n_left).alias(
            "imbalance"
        ),
        (to_decimal(n_left, 19) * n_right * (n_left + n_right)).alias("weight"),
    )
    # Use floating point only to shortlist candidates; exact arithmetic selects the best one.
    approx_gain = col("imbalance").cast("double") ** 2 / col("weight").cast("double")
    improving_splits = splits.filter(col("imbalance") != 0)
    max_gains = improving_splits.groupBy("run_id").agg(F.max(approx_gain).alias("lead"))
    candidates = null_safe_join(improving_splits, max_gains, ["run_id"]).filter(
        approx_gain >= col("lead") * (1 - _RELATIVE_TOLERANCE)
    )
    sort_key = struct(_gain_sort_key(col("imbalance"), col("weight")), -col("place"))
    best_split = max_by(struct("place", "total"), "merit").alias("cut")
    return (
        candidates.withColumn("merit", sort_key)
        .groupBy("run_id")
        .agg(best_split)
        .select("run_id", "cut.*")
    )


def _gain_sort_key(imbalance: Column, weight: Column) -> Column:
    """Return a binary sort key with the same ordering and ties as ``imbalance**2 / weight``.

    The square exceeds Spark's decimal precision. Both inputs are below 2**127, so distinct gains
    differ by more than 2**-254.
    """

    @arrow_udf("binary")
    def encode_fixed_point(imbalances: pa.Array, weights: pa.Array) -> pa.Array:
        pairs = zip(imbalances.to_pylist(), weights.to_pylist())
        return pa.array(
            [((int(imb) ** 2 << 254) // int(wt)).to_bytes(64) for imb, wt in pairs],
            pa.binary(),
        )

    return encode_fixed_point(imbalance, weight)
