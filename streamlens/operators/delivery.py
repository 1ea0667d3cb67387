"""Reconcile messages between the input and output topics to measure loss, duplication and latency.

The two topics are unioned and aggregated by message key rather than joined, so a message that was retried
and replayed many times on both sides cannot cause a many-to-many row explosion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    try_divide,
    try_subtract,
    when,
)

from streamlens.functions.numbers import ceil_div, floor_div, to_decimal
from streamlens.functions.payloads import parse_output_key
from streamlens.operators.joins import null_safe_join
from streamlens.operators.ordered import (
    RunningAggregate,
    with_previous,
    with_running_aggregates,
)
from streamlens.operators.topics import (
    MESSAGE_KEY,
    PARTITION,
    OFFSET_KEY,
    drop_transaction_markers,
    parse_input_messages,
    parse_output_messages,
    transaction_ends,
    filter_visible_rows,
)
from streamlens.operators.windows import roll_up_panes
from streamlens.storage import materialise

FAULT_COLUMNS = ("lost", "duplicated", "unexpected")
ACTIVITY_KEY = (*PARTITION, "bucket")


def union_message_observations(
    input_log: DataFrame, output_log: DataFrame
) -> DataFrame:
    """Return one row per message append to the input (``entered_ms``) or output (``left_ms``) topic.

    Supports batch and streaming DataFrames.
    """
    inputs = parse_input_messages(input_log).select(
        *MESSAGE_KEY, col("append_ms").alias("entered_ms")
    )
    outputs = parse_output_messages(output_log).select(
        *MESSAGE_KEY, col("append_ms").alias("left_ms")
    )
    return inputs.unionByName(outputs, allowMissingColumns=True)


def get_first_observations(observations: DataFrame) -> DataFrame:
    """Return each message's earliest input and output times from ``union_message_observations`` output.

    Supports batch and streaming DataFrames.
    """
    return observations.groupBy(*MESSAGE_KEY).agg(
        *(F.min(name).alias(name) for name in ("entered_ms", "left_ms"))
    )


def latency_breakdown(observations: DataFrame) -> DataFrame:
    """Split the latency of messages seen in both topics into time to reach the input topic and time in the job."""
    return observations.dropna(subset=["entered_ms", "left_ms"]).select(
        *MESSAGE_KEY,
        try_subtract("entered_ms", "input_ts").alias("produce_ms"),
        (col("left_ms") - col("entered_ms")).alias("job_ms"),
    )


def backlog(observations: DataFrame, tick_ms: int) -> DataFrame:
    """Return the number of in-flight messages and the age of the oldest, at each tick that has any."""
    in_flight = (
        observations.dropna(subset=["entered_ms", "left_ms"])
        .groupBy(
            "run_id",
            ceil_div("entered_ms", tick_ms).alias("first_window"),
            (ceil_div("left_ms", tick_ms) - 1).alias("last_window"),
        )
        .agg(count("*").alias("n"), F.min("entered_ms").alias("entered_ms"))
    )
    ticks = roll_up_panes(
        in_flight,
        ["run_id"],
        [F.sum("n").alias("waiting"), F.min("entered_ms").alias("entered_ms")],
    )
    tick_time = col("window_no") * tick_ms
    return ticks.select(
        "run_id",
        tick_time.alias("tick_ms"),
        "waiting",
        (tick_time - col("entered_ms")).alias("oldest_wait_ms"),
    )


def find_auditable_runs(input_log: DataFrame, output_log: DataFrame) -> DataFrame:
    """Return the ``run_id`` of each run present in both the input and output logs."""
    return (
        input_log.select("run_id")
        .distinct()
        .join(output_log.select("run_id").distinct(), "run_id")
    )


def reconcile_deliveries(
    input_log: DataFrame, output_log: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count how often each message in ``runs`` was ``sent`` and visibly ``delivered``, and derive ``FAULT_COLUMNS``.

    Each run's fault-free messages are aggregated into one row with null ``input_ts`` and ``seq``.
    """

    def tag_source(messages: DataFrame, is_input: bool) -> DataFrame:
        return messages.select(
            *OFFSET_KEY, "input_ts", "seq", lit(is_input).alias("is_input")
        )

    txn_ends = materialise(transaction_ends(output_log))
    sent = tag_source(parse_input_messages(input_log), True)
    delivered = tag_source(
        filter_visible_rows(parse_output_messages(output_log), txn_ends), False
    )
    combined = null_safe_join(
        sent.unionByName(delivered), runs, ["run_id"], "left_semi"
    )
    counts = (
        combined.distinct()
        .groupBy(*MESSAGE_KEY)
        .agg(
            count_if("is_input").alias("sent"),
            count_if(~col("is_input")).alias("delivered"),
        )
    )
    count_diff = col("delivered") - col("sent")
    was_sent = col("sent") > 0
    mismatch_keys = [
        when(count_diff != 0, col(name)).alias(name) for name in ("input_ts", "seq")
    ]
    return counts.groupBy("run_id", *mismatch_keys).agg(
        F.sum("sent").alias("sent"),
        F.sum("delivered").alias("delivered"),
        F.sum(when(count_diff < 0, -count_diff).otherwise(0)).alias("lost"),
        F.sum(when(was_sent & (count_diff > 0), count_diff).otherwise(0)).alias(
            "duplicated"
        ),
        F.sum(when(~was_sent, count_diff).otherwise(0)).alias("unexpected"),
    )


def summarise_deliveries(reconciliation: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate ``reconcile_deliveries`` output for each of ``runs`` and flag ``exactly_once`` delivery."""
    totals = reconciliation.groupBy("run_id").agg(
        *(F.sum(name).alias(name) for name in ("sent", "delivered", *FAULT_COLUMNS))
    )
    return (
        runs.join(totals, "run_id", "left")
        .fillna(0)
        .withColumn("exactly_once", greatest(*FAULT_COLUMNS) == 0)
    )


def reconcile_partitions(input_log: DataFrame, topic: DataFrame) -> DataFrame:
    """Reconcile like ``reconcile_deliveries``, for a ``topic`` that should preserve each message's input partition.

    Every row of the topic is counted. The result also includes the sums that
    ``summarise_partition_deliveries`` needs to compute its means.
    """
    group_keys = [*PARTITION, "input_ts", "seq"]
    sent = (
        parse_input_messages(input_log)
        .distinct()
        .select(*group_keys, col("append_ms").alias("entered_ms"))
    )
    delivered = parse_output_messages(
        topic.withColumn("msg_key", parse_output_key(col("payload")))
    )
    counts = (
        sent.unionByName(delivered, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            count("entered_ms").alias("sent"),
            count("log_offset").alias("delivered"),
            (F.max("log_offset") + 1).alias("high_offset"),
            F.sum("msg_key").alias("key_sum"),
            F.sum(to_decimal("entered_ms", 19) - col("input_ts")).alias(
                "entry_latencies"
            ),
            F.sum(to_decimal("append_ms", 19) - col("input_ts")).alias(
                "exit_latencies"
            ),
        )
    )
    count_diff = col("delivered") - col("sent")
    mismatch_keys = [
        when(count_diff != 0, col(name)).alias(name) for name in ("input_ts", "seq")
    ]
    with_faults = counts.withColumns(
        {
            "lost": greatest(-count_diff, lit(0)),
            "duplicated": greatest(count_diff, lit(0)),
        }
    )
    return with_faults.groupBy(*PARTITION, *mismatch_keys).agg(
        *_reconciliation_aggregates()
    )


def summarise_partition_deliveries(reconciliation: DataFrame) -> DataFrame:
    """Aggregate ``reconcile_partitions`` output per partition, adding the in-job ``mean_delay`` and ``mean_latency``."""
    entry_latency_sum = col("entry_latencies")
    exit_latency_sum = col("exit_latencies")
    is_fault_free = col("lost") + col("duplicated") == 0
    means = {
        "mean_delay": when(
            is_fault_free,
            (exit_latency_sum - entry_latency_sum).cast("double") / col("sent"),
        ),
        "mean_latency": try_divide(exit_latency_sum.cast("double"), "delivered"),
    }
    return (
        reconciliation.groupBy(*PARTITION)
        .agg(*_reconciliation_aggregates())
        .withColumns(means)
        .drop(entry_latency_sum, exit_latency_sum)
    )


def _reconciliation_aggregates() -> list[Column]:
    names = (
        "sent",
        "delivered",
        "high_offset",
        "lost",
        "duplicated",
        "key_sum",
        "entry_latencies",
        "exit_latencies",
    )
    return [
        (F.max if name == "high_offset" else F.sum)(name).alias(name) for name in names
    ]


def find_duplicate_bursts(output_log: DataFrame) -> DataFrame:
    """Find the offset ranges of consecutive duplicate messages in each partition."""
    outputs = materialise(
        parse_output_messages(output_log)
        .select(*OFFSET_KEY, "append_ms", "input_ts", "seq")
        .distinct()
    )
    write_order = struct("append_ms", "part_no", "log_offset")
    duplicate_keys = materialise(
        outputs.groupBy(*MESSAGE_KEY).count().filter(col("count") > 1)
    )
    first_writes = (
        null_safe_join(outputs, duplicate_keys, MESSAGE_KEY, "left_semi")
        .groupBy(*MESSAGE_KEY)
        .agg(F.min(write_order).alias("first"))
    )

    is_duplicate = (write_order > col("first")).eqNullSafe(True).alias("is_repeat")
    flagged = null_safe_join(
        outputs, materialise(first_writes), MESSAGE_KEY, "left"
    ).select(*OFFSET_KEY, "input_ts", is_duplicate)
    last_original_offset = {
        "after_offset": RunningAggregate(
            F.max, when(~col("is_repeat"), col("log_offset"))
        )
    }
    duplicates = with_running_aggregates(
        flagged, PARTITION, ["log_offset"], last_original_offset
    ).filter("is_repeat")
    bursts = duplicates.groupBy(*PARTITION, "after_offset").agg(
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        count("*").alias("n"),
        try_subtract(F.max("input_ts"), F.min("input_ts")).alias("span_ms"),
    )
    return bursts.drop("after_offset")


def filter_non_transactional_outputs(output_log: DataFrame) -> DataFrame:
    """Return the output messages written outside a transaction, which may be duplicated after a failure.

    Supports batch and streaming DataFrames.
    """
    return parse_output_messages(output_log.filter(isnull("txn_id"))).select(
        *MESSAGE_KEY, "part_no", "log_offset", "append_ms"
    )


def activity(output_log: DataFrame, stall_ms: int) -> DataFrame:
    """Return each partition's first and last append time per bucket of ``stall_ms``.

    A stall cannot fit within one bucket, so this is the only state needed to detect every stall.
    Supports batch and streaming DataFrames.
    """
    buckets = drop_transaction_markers(output_log).groupBy(
        *PARTITION, floor_div("append_ms", stall_ms).alias("bucket")
    )
    return buckets.agg(
        F.min("append_ms").alias("first_ms"), F.max("append_ms").alias("last_ms")
    )


def stalls(buckets: DataFrame, stall_ms: int) -> DataFrame:
    """Find gaps of at least ``stall_ms`` between consecutive ``activity`` buckets."""
    gaps = with_previous(buckets, PARTITION, ["bucket"], {"from_ms": "last_ms"}).select(
        *PARTITION,
        "from_ms",
        col("first_ms").alias("until_ms"),
        (col("first_ms") - col("from_ms")).alias("stall_ms"),
    )
    return gaps.filter(col("stall_ms") >= stall_ms)
