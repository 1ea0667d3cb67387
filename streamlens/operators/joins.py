"""Join helpers that preserve parallelism on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, pmod, sequence, struct

from streamlens.functions.numbers import floor_div


def null_safe_join(
    fact_df: DataFrame, dimension_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join that adaptive query execution (AQE) can always re-plan.

    AQE broadcasts the dimension table if its runtime size allows, and otherwise splits skewed partitions.
    It skips the split when an aggregation before or after the join shares the join's partitioning, which
    is common for per-run metrics. Null-safe join keys avoid this because they are partitioned differently.
    """
    aliases = {key: f"_dimension_{key}" for key in on}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return fact_df.join(
        dimension_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())


def filter_by_recent_keys(
    history_df: DataFrame, recent_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of a large ``history_df`` whose key appears in ``recent_df``, which should be cached.

    The min/max range of each key column in ``recent_df`` is pushed down to the scan, which skips most
    files written for other runs or earlier times.
    """
    bounds = recent_df.agg(*(struct(F.min(key), F.max(key)) for key in on)).first()
    for key, (low, high) in zip(on, bounds):
        history_df = history_df.filter(isnull(key) | col(key).between(low, high))
    return null_safe_join(history_df, recent_df.select(*on), on, "left_semi")


def range_join(
    points_df: DataFrame,
    anchors_df: DataFrame,
    on: Sequence[str],
    *,
    time: str,
    anchor_time: str,
    before_ms: int,
    after_ms: int,
) -> DataFrame:
    """Join each anchor to the points with the same key in ``(anchor_time - before_ms, anchor_time + after_ms]``.

    Both sides are joined on time buckets as wide as the range, so a point is only compared with nearby anchors.
    """
    bucket_ms = before_ms + after_ms
    start = col(anchor_time) - before_ms
    end = col(anchor_time) + after_ms
    buckets = explode(
        sequence(floor_div(start + 1, bucket_ms), floor_div(end, bucket_ms))
    )
    candidates_df = null_safe_join(
        points_df.withColumn("_bucket", floor_div(time, bucket_ms)),
        anchors_df.withColumn("_bucket", buckets),
        [*on, "_bucket"],
    )
    return candidates_df.filter((col(time) > start) & (col(time) <= end)).drop(
        "_bucket"
    )


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    salt_by: Column,
    num_salts: Column | int,
) -> DataFrame:
    """Perform an inner join, salting ``skewed_df`` into ``num_salts`` buckets and replicating ``other_df`` to each.

    ``num_salts`` may vary by key. Intended for stream-stream joins, whose state cannot be re-planned at runtime.
    """
    salted_df = skewed_df.withColumn("_salt", pmod(F.hash(salt_by), lit(num_salts)))
    replicated_df = other_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts) - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"]).drop("_salt")
