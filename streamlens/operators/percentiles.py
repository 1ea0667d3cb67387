"""Exact percentiles of integers, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from streamlens.functions.numbers import to_decimal
from streamlens.operators.joins import null_safe_join
from streamlens.operators.ordered import RunningAggregate, with_running_aggregates
from streamlens.storage import materialise


def compute_exact_distribution(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute ``n``, ``mean``, ``max`` and ``p<percent>`` (the value at rank ``ceil(percent * n / 100)``) per group.

    Each row of ``counts_df`` represents ``count`` occurrences of its value. Only the histogram is sorted, block
    by block, whereas Spark's built-in exact percentile holds an entire group in one task's memory.
    """
    histogram_df = materialise(
        counts_df.groupBy(*keys, value_col).agg(F.sum("count").alias("count"))
    )
    totals_df = histogram_df.groupBy(*keys).agg(F.sum("count").alias("n"))
    ranked_df = with_running_aggregates(
        histogram_df, keys, [value_col], {"rank": RunningAggregate(F.sum, col("count"))}
    )
    rank_conditions = {
        percent: col("rank") * 100 >= col("n") * percent for percent in percents
    }
    return (
        null_safe_join(ranked_df, totals_df, keys)
        .groupBy(*keys, "n")
        .agg(
            (
                F.sum(to_decimal(value_col, 19) * col("count")).cast("double")
                / col("n")
            ).alias("mean"),
            F.max(value_col).alias("max"),
            *(
                F.min(when(condition, col(value_col))).alias(f"p{percent}")
                for percent, condition in rank_conditions.items()
            ),
        )
    )
