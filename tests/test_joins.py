"""Tests for join correctness and parallelism under data skew."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from streamlens.operators.joins import null_safe_join, range_join, salted_join
from streamlens.sinks.folder import JobFolder
from streamlens.sinks.streams import foreach_batch_sink
from streamlens.sources.tables import stream_table
from streamlens.streaming.joins import compute_salts_by_key
from streamlens.streaming.runner import run_queries
from tests.support import create_df, rows


def test_null_safe_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    fact_df = spark.range(0, 60_000, 1, 6).withColumn(
        "key", when(col("id") % 20 == 0, col("id"))
    )
    dim_df = fact_df.groupBy("key").agg(F.min("id").alias("first"))
    result_df = (
        null_safe_join(fact_df, dim_df, ["key"])
        .groupBy("key")
        .agg(F.max(col("id") - col("first")))
    )
    assert dict(result_df.collect())[None] == 59_998
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_micro_batches_run_with_aqe_enabled(spark, data, out):
    data.add("messages", [(0, 0, 0, 0, 0)])
    messages_df = stream_table(spark, data.path, "messages")
    aqe_settings = []

    def record_aqe_setting(batch_df, _):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    stateless_writer = messages_df.writeStream.foreachBatch(record_aqe_setting)
    stateful_writer = foreach_batch_sink(
        messages_df.groupBy("msg_key").count(), record_aqe_setting, mode="update"
    )
    run_queries(
        JobFolder(spark, out, "test"),
        stateless=stateless_writer,
        stateful=stateful_writer,
    )
    assert aqe_settings == ["true", "true"]


def test_range_join_excludes_lower_bound_and_includes_upper_bound(spark):
    points = [(key, time) for key in (1, 2) for time in range(-30, 30)]
    anchors = [(1, -11), (1, 0), (1, 1), (2, 29), (3, 0)]
    joined_df = range_join(
        create_df(spark, "key int, time long", points),
        create_df(spark, "key int, anchor long", anchors),
        ["key"],
        time="time",
        anchor_time="anchor",
        before_ms=3,
        after_ms=4,
    )
    expected = [
        (key, time, anchor)
        for key, time in points
        for anchor_key, anchor in anchors
        if key == anchor_key and -3 < time - anchor <= 4
    ]
    assert rows(joined_df) == expected


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = spark.range(100).withColumn("key", least("id", lit(2)))
    dim_df = create_df(
        spark, "key long, name string", [(1, "one"), (2, "hot"), (3, "unused")]
    )
    assert rows(salted_join(skewed_df, dim_df, ["key"], col("id"), 4)) == rows(
        skewed_df.join(dim_df, "key")
    )


def test_only_hot_keys_are_salted_and_salts_persist_across_restarts(spark, out):
    keys_df = create_df(spark, "key long", [(1,), (1000,)])
    folder = JobFolder(spark, out, "test")
    backlog_df = spark.range(300).select(
        when(col("id") < 200, col("id")).otherwise(1000).alias("key")
    )
    for input_df in (backlog_df, backlog_df.limit(0)):
        assert rows(
            keys_df.withColumn("salts", compute_salts_by_key(folder, input_df, "key"))
        ) == [(1, 1), (1000, 8)]
