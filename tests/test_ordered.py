"""Tests that bucketed window functions match a native Spark window over the full series."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    spark_partition_id,
)

from streamlens.operators.ordered import (
    RunningAggregate,
    as_of_join,
    with_row_window,
    with_running_aggregates,
    with_range_window,
)
from streamlens.operators.percentiles import compute_exact_distribution
from streamlens.operators.rows import spread
from streamlens.session import BLOCK_WIDTH_CONF
from tests.support import assert_same_rows, create_df, rows

BUCKET_WIDTHS = [1, 7, 1000]


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(1)
    records = [
        (key, position, rng.choice([None, *range(9)]))
        for key, length in (("hot", 150), ("sparse", 6), ("single", 1), (None, 20))
        for position in rng.sample(range(-100, 100), length)
    ]
    return create_df(spark, "key string, position long, value long", records)


def get_full_series_window():
    return Window.partitionBy("key").orderBy("position")


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_row_window_matches_native_window(series, width):
    def build_columns(window):
        return {
            "back": lag("value", 3).over(window),
            "around": F.sum("value").over(window.rowsBetween(-3, 2)),
        }

    actual_df = with_row_window(
        series, ["key"], ["position"], build_columns, before=3, after=2, width=width
    )
    assert rows(actual_df) == rows(
        series.withColumns(build_columns(get_full_series_window()))
    )


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_range_window_matches_native_window(series, configure, width):
    def build_columns(window):
        return {"nearby": F.sum("value").over(window.rangeBetween(-5, 4))}

    configure({BLOCK_WIDTH_CONF: width})
    actual_df = with_range_window(series, ["key"], "position", build_columns, reach=5)
    assert rows(actual_df) == rows(
        series.withColumns(build_columns(get_full_series_window()))
    )


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_running_aggregates_match_native_window(series, width):
    aggregates = {
        "total": RunningAggregate(F.sum, col("value")),
        "record": RunningAggregate(F.max, col("value"), inclusive=False),
    }
    expected_columns = {
        "total": F.sum("value").over(get_full_series_window()),
        "record": F.max("value").over(
            get_full_series_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    assert rows(
        with_running_aggregates(series, ["key"], ["position"], aggregates, width=width)
    ) == rows(series.withColumns(expected_columns))


def test_single_long_series_is_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_running_aggregates(
        spark.range(64_000),
        [],
        ["id"],
        {"place": RunningAggregate(F.sum, lit(1))},
        width=500,
    )
    mismatch_count = count_if(col("place") != col("id") + 1)
    partition_stats = rows(
        numbered_df.groupBy(spark_partition_id()).agg(count("*"), mismatch_count)
    )
    assert max(size for _, size, _ in partition_stats) < 64_000 / 4
    assert sum(mismatches for _, _, mismatches in partition_stats) == 0


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [None, "b", "b", "c"]),
        ({"strict": True}, [None, None, "b", "c"]),
        ({"forward": True}, ["b", "b", "c", None]),
        ({"forward": True, "strict": True}, ["b", "c", "c", None]),
    ],
)
def test_as_of_join(spark, configure, options, expected):
    configure({BLOCK_WIDTH_CONF: 4})
    left_df = create_df(
        spark, "key int, time long", [(1, -5), (1, 0), (1, 30), (1, 99)]
    )
    right_df = create_df(
        spark,
        "key int, known long, fact string",
        [(1, 0, "a"), (1, 0, "b"), (1, 50, "c"), (2, 20, "other")],
    )
    joined_df = as_of_join(
        left_df, right_df, ["key"], time="time", fact_time="known", **options
    )
    assert [fact for _, fact in rows(joined_df, "time", "fact")] == expected


def test_exact_distribution(spark, configure):
    configure({BLOCK_WIDTH_CONF: 8})
    value_counts = [("a", value, 1) for value in range(1, 202)] + [
        ("b", -5, 98),
        ("b", -5, 1),
        ("b", 1000, 1),
    ]
    actual_df = compute_exact_distribution(
        create_df(spark, "key string, value long, count long", value_counts),
        ["key"],
        "value",
        (50, 99),
    )
    assert_same_rows(
        rows(actual_df),
        [("a", 201, 101.0, 201, 101, 199), ("b", 100, 5.05, 1000, -5, -5)],
    )


def test_spread_explodes_long_range_across_partitions_and_skips_empty_range(spark):
    ranges_df = create_df(spark, "low long, high long", [(-3, 200_000), (5, 5), (9, 8)])
    exploded_df = spread(ranges_df, "number", "low", "high").withColumn(
        "task", spark_partition_id()
    )
    summary_df = exploded_df.groupBy("low").agg(
        count("*"), count_distinct("number"), F.min("number"), F.max("number")
    )
    assert rows(summary_df) == [(-3, 200_004, 200_004, -3, 200_000), (5, 1, 1, 5, 5)]
    assert exploded_df.select("task").distinct().count() == 8
