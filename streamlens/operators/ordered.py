"""Skew-resistant window functions for series of any length.

A plain ``Window.partitionBy(keys)`` sorts an entire series in one task, and a single partition, file or key
can account for much of a table. These functions split each series into blocks on its first order column,
process the blocks in parallel, and combine only a few rows per block to handle block boundaries.
The results match those of the plain window.

Throughout, ``order_cols`` must name non-null columns, and the first must be an integer. If that column is
unique within a series (e.g. offsets, line numbers or poll times), the block width bounds the rows per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lag, lead, lit, sequence, struct

from streamlens.functions.numbers import div
from streamlens.session import get_block_width


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate definition. ``fold`` must be able to merge its own partial results, like ``sum`` or ``max``."""

    fold: Callable[[str], Column]
    value: Column
    inclusive: bool = True


def with_row_window(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    before: int = 0,
    after: int = 0,
    width: int | None = None,
) -> DataFrame:
    """Add new window columns whose frames span at most ``before`` preceding and ``after`` following rows."""
    block_id = div(order_cols[0], width or get_block_width(df.sparkSession))
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_cols)
    series_window = Window.partitionBy(*keys).orderBy(*order_cols)

    def crosses_block_boundary(preceding: int, following: int) -> Column:
        return (
            lag(order_cols[0], preceding).over(block_window).isNull()
            | lead(order_cols[0], following).over(block_window).isNull()
        )

    reach = before + after
    boundary_flags = {
        "_unsettled": crosses_block_boundary(before, after),
        "_near_cut": crosses_block_boundary(reach, reach),
    }
    flagged_df = df.withColumn("_block", block_id).withColumns(
        build_columns(block_window) | boundary_flags
    )
    recomputed_df = (
        flagged_df.filter("_near_cut")
        .withColumns(build_columns(series_window))
        .filter("_unsettled")
    )
    return (
        flagged_df.filter(~col("_unsettled"))
        .unionByName(recomputed_df)
        .drop("_block", *boundary_flags)
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    source_cols: dict[str, str],
    *,
    width: int | None = None,
) -> DataFrame:
    """Add lag columns with the previous row's values. ``source_cols`` maps each new column to its source column."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {name: lag(source).over(window) for name, source in source_cols.items()}

    return with_row_window(
        df, keys, order_cols, build_lag_columns, before=1, width=width
    )


def with_steady_state_flag(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    warmup_rows: int,
    cooldown_rows: int,
) -> DataFrame:
    """Add a ``steady`` flag that is false for the first ``warmup_rows`` and last ``cooldown_rows`` of each series."""

    def build_steady_flag(window: WindowSpec) -> dict[str, Column]:
        lag_value = lag(order_cols[0], warmup_rows).over(window)
        lead_value = lead(order_cols[0], cooldown_rows).over(window)
        return {"steady": lag_value.isNotNull() & lead_value.isNotNull()}

    return with_row_window(
        df, keys, order_cols, build_steady_flag, before=warmup_rows, after=cooldown_rows
    )


def with_range_window(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    reach: int,
) -> DataFrame:
    """Add window columns whose range frames span at most ``reach`` in each direction. Blocks overlap by ``reach``."""
    width = max(get_block_width(df.sparkSession), reach)
    block_ids = sequence(div(col(time) - reach, width), div(col(time) + reach, width))
    block_window = Window.partitionBy(*keys, "_block").orderBy(time)
    replicated_df = df.withColumn("_block", explode(block_ids)).withColumns(
        build_columns(block_window)
    )
    return replicated_df.filter(col("_block") == div(time, width)).drop("_block")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    *,
    width: int | None = None,
) -> DataFrame:
    """Add running aggregates. Each block starts from a seed row holding the aggregate of all preceding blocks."""
    input_columns = {name: spec.value for name, spec in aggregates.items()}
    blocked_df = df.withColumns(
        {
            "_block": div(order_cols[0], width or get_block_width(df.sparkSession)),
            **input_columns,
        }
    )

    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals_df = blocked_df.groupBy(*keys, "_block").agg(
        *(spec.fold(name).alias(name) for name, spec in aggregates.items())
    )
    seeds_df = block_totals_df.withColumns(
        {
            name: spec.fold(name).over(preceding_blocks_window)
            for name, spec in aggregates.items()
        }
    )

    # Seed rows have null order columns, so they sort first in their block.
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_cols)
    running_columns = {
        name: spec.fold(name).over(
            block_window.rowsBetween(
                Window.unboundedPreceding, 0 if spec.inclusive else -1
            )
        )
        for name, spec in aggregates.items()
    }
    seeded_df = blocked_df.unionByName(seeds_df, allowMissingColumns=True)
    return (
        seeded_df.withColumns(running_columns)
        .filter(col(order_cols[0]).isNotNull())
        .drop("_block")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each series."""
    return with_running_aggregates(
        df, keys, order_cols, {output_col: RunningAggregate(F.sum, lit(1))}
    )


def as_of_join(
    left_df: DataFrame,
    facts_df: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    fact_time: str,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Join each left row to the latest fact with the same key at or before ``time``, with nulls if none matches.

    ``forward`` matches the earliest fact at or after ``time`` instead, and ``strict`` excludes equal times.
    Ties go to the greatest fact, compared in column order. The two sides are unioned into one series
    rather than joined, which avoids a per-key Cartesian product.
    """
    fact_cols = [name for name in facts_df.columns if name not in keys]
    direction = -1 if forward else 1
    tagged_left_df = left_df.withColumns(
        {"_position": col(time) * direction - int(strict), "_asks": lit(True)}
    )
    position = (col(fact_time) * direction).alias("_position")
    tagged_facts_df = facts_df.select(
        *keys,
        position,
        lit(False).alias("_asks"),
        struct(position, *fact_cols).alias("_fact"),
    )
    unioned_df = tagged_left_df.unionByName(tagged_facts_df, allowMissingColumns=True)
    filled_df = with_running_aggregates(
        unioned_df,
        keys,
        ["_position", "_asks"],
        {"_fact": RunningAggregate(F.max, col("_fact"))},
    )
    return filled_df.filter("_asks").select(
        *left_df.columns, *(col("_fact")[name].alias(name) for name in fact_cols)
    )
