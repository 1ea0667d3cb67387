"""State and per-subtask key distribution of keyed message streams."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    current_timestamp,
    inline,
    lit,
    min_by,
    nullif,
    pmod,
    posexplode,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_millis,
    when,
)

from streamlens.functions.keys import (
    draw,
    key_after_stages,
    deterministic_random,
    should_update_state,
    rekey_as_decimal,
    rekey,
)
from streamlens.functions.numbers import div, floor_div
from streamlens.operators import configs
from streamlens.operators.joins import null_safe_join
from streamlens.operators.ordered import RunningAggregate, with_running_aggregates
from streamlens.operators.rows import create_empty_df, spread
from streamlens.operators.topics import parse_input_messages
from streamlens.storage import materialise

KEY_STATE_SCHEMA = "msg_key long, n_seen long, n_writes long"

_SLICE_MS = 16


def enrich(
    messages_df: DataFrame, derive_column: Callable[[Column], Column]
) -> DataFrame:
    """Add ``random_no``, the processing time ``now_ms``, and the aliased column ``derive_column`` computes from it.

    The values are deterministic on replay: ``random_no`` is a hash of ``seq``, and in a streaming query the
    time is the micro-batch timestamp, which Spark checkpoints with the offsets.
    """
    new_columns = {
        "random_no": deterministic_random("seq"),
        "now_ms": unix_millis(current_timestamp()),
    }
    return messages_df.withColumns(new_columns).select(
        "*", derive_column(col("now_ms"))
    )


def apply_stateful_map(
    messages_df: DataFrame,
    keyspace: int,
    rewrite_probability: float,
    state_df: DataFrame | None = None,
) -> DataFrame:
    """Apply a keyed stateful map to messages in arrival order and assign each an ``out_key``.

    A key's state is written on its first message and occasionally rewritten, depending on ``draw``. Each row
    carries the key's running ``n_seen`` and ``n_writes``, continuing from the counts in ``state_df``.
    """
    initial_state_df = (
        create_empty_df(messages_df.sparkSession, KEY_STATE_SCHEMA)
        if state_df is None
        else state_df
    )
    return null_safe_join(
        _with_running_key_counts(messages_df, rewrite_probability),
        initial_state_df,
        ["msg_key"],
        "left",
    ).select(
        "msg_key",
        (coalesce("n_seen", lit(0)) + col("seen")).alias("n_seen"),
        "seq",
        "input_ts",
        "draw",
        (coalesce("n_writes", lit(1)) + col("rewrites")).alias("n_writes"),
        rekey("msg_key", keyspace).alias("out_key"),
    )


def compute_slot_states(
    messages_df: DataFrame, num_slots: int, rewrite_probability: float
) -> DataFrame:
    """Compute the state of each subtask's slots, written on first use and occasionally rewritten. Supports streaming."""
    rewrite_ms = when(
        should_update_state(draw("seq"), rewrite_probability), col("arrival_ms")
    ).alias("rewrite_ms")
    accesses_df = messages_df.select(
        "subtask", pmod("msg_key", lit(num_slots)).cast("int").alias("slot"), rewrite_ms
    )
    return accesses_df.groupBy("subtask", "slot").agg(
        count("*").alias("n_seen"),
        (count("rewrite_ms") + 1).alias("n_writes"),
        F.max("rewrite_ms").alias("last_rewrite_ms"),
    )


def propagate_through_stages(
    totals_df: DataFrame, group_cols: Sequence[str], keyspace: int, num_stages: int
) -> DataFrame:
    """Propagate per-key totals through ``num_stages`` stages, returning one row per group, ``stage_no`` and ``msg_key``.

    A key determines all of its downstream keys, so only the totals are re-keyed, not the individual messages.
    """
    measure_cols = [
        name for name in totals_df.columns if name not in (*group_cols, "msg_key")
    ]
    stage_keys = array(
        *(
            key_after_stages("msg_key", keyspace, stage_no)
            for stage_no in range(num_stages)
        )
    )
    exploded_df = totals_df.select(
        *group_cols, posexplode(stage_keys).alias("stage_no", "msg_key"), *measure_cols
    )
    return exploded_df.groupBy(*group_cols, "stage_no", "msg_key").agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )


def compute_subtask_load(
    messages_df: DataFrame, num_subtasks: int, keys_per_subtask: int, depth: int
) -> DataFrame:
    """Count the messages and keys per subtask, at the source and after each of ``depth`` re-keying stages."""
    keyspace = num_subtasks * keys_per_subtask
    key_counts_df = messages_df.groupBy(
        pmod("msg_key", lit(keyspace)).alias("msg_key")
    ).agg(count("*").alias("n"))
    load_df = (
        propagate_through_stages(key_counts_df, [], keyspace, depth + 1)
        .groupBy(
            "stage_no", div("msg_key", keys_per_subtask).cast("int").alias("owner_no")
        )
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_keys"),
            min_by("msg_key", struct(-col("n"), "msg_key")).alias("top_key"),
        )
    )
    return load_df.withColumn(
        "load_share", col("n") / F.sum("n").over(Window.partitionBy("stage_no"))
    )


def compute_state_sizes(input_log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Compute the state size in bytes of each subtask in a keyed run's first stage.

    The run's state budget is either per subtask or shared across subtasks, and is divided evenly among a
    subtask's keys. The size is null below one byte per key, and ``owner_no`` is null if it overflows 32 bits.
    """
    sizing_cols = ("state_bytes", "parallelism", "keys_per_part")
    settings_df = configs.parse_pipeline_settings(runs_df, "shuffle", *sizing_cols)
    keyed_runs_df = materialise(
        settings_df.filter(col("shuffle") & configs.all_positive(*sizing_cols)).select(
            "run_id", *sizing_cols
        )
    )
    keys_df = parse_input_messages(
        null_safe_join(input_log_df, keyed_runs_df, ["run_id"])
    ).select(
        "run_id",
        *sizing_cols,
        rekey_as_decimal("seq", "parallelism", "keys_per_part").alias("msg_key")
    )
    owner_no = div("msg_key", "keys_per_part").alias("owner_no")
    key_counts_df = (
        keys_df.distinct()
        .groupBy("run_id", *sizing_cols, owner_no)
        .agg(count("*").alias("keys_held"))
    )

    def compute_state_bytes(budget: Column) -> Column:
        return col("keys_held") * nullif(div(budget, "keys_per_part"), lit(0))

    return key_counts_df.select(
        "run_id",
        col("owner_no").try_cast("int").alias("owner_no"),
        "keys_held",
        compute_state_bytes(col("state_bytes")).alias("bytes_own_budget"),
        compute_state_bytes(div("state_bytes", "parallelism")).alias(
            "bytes_shared_budget"
        ),
    )


def active_keys(
    messages_df: DataFrame, interval_ms: int, sketch_bits: int = 14
) -> DataFrame:
    """Return the row count and the approximate active and cumulative distinct key counts per arrival interval.

    A theta sketch keeps the ``2 ** sketch_bits`` smallest key hashes, so it is exact up to that many keys, has
    a standard error of ``2 ** (-sketch_bits / 2)`` beyond that, and does not depend on row order.
    """
    intervals_df = messages_df.groupBy(
        floor_div("arrival_ms", interval_ms).alias("interval_no")
    ).agg(
        count("*").alias("n"), theta_sketch_agg("msg_key", sketch_bits).alias("touched")
    )
    running_union = RunningAggregate(
        lambda sketches: theta_union_agg(sketches, sketch_bits), col("touched")
    )
    return with_running_aggregates(
        materialise(intervals_df), [], ["interval_no"], {"held": running_union}
    ).select(
        (col("interval_no") * interval_ms).alias("interval_ms"),
        "n",
        theta_sketch_estimate("touched").alias("active_keys"),
        theta_sketch_estimate("held").alias("total_keys"),
    )


def sketch_frequent_keys(
    messages_df: DataFrame, hot_share: float, count_error: float
) -> DataFrame:
    """Return a single row with ``n_total`` and the ``candidates`` for ``hot_keys``. Supports batch and streaming.

    Each task builds a fixed-size frequent-items sketch, and only the sketches are merged and stored.
    The error in each count is less than ``count_error`` times ``n_total``, regardless of row order.
    """
    if not 0 < count_error < hot_share / 2:
        raise ValueError(
            "the count error must be positive and below half the share that makes a key hot"
        )
    num_candidates = math.ceil(2 / hot_share)
    max_items_tracked = math.ceil(4 / count_error)
    sketch = call_function(
        "approx_top_k", col("msg_key"), lit(num_candidates), lit(max_items_tracked)
    )
    return messages_df.agg(count("*").alias("n_total"), sketch.alias("candidates"))


def hot_keys(summary_df: DataFrame, hot_share: float, count_error: float) -> DataFrame:
    """Return every key with at least ``hot_share`` of the rows, and none below ``hot_share - 2 * count_error``."""
    candidates_df = summary_df.select(inline("candidates"), "n_total").toDF(
        "msg_key", "n_estimate", "n_total"
    )
    return candidates_df.filter(
        col("n_estimate") >= col("n_total") * (hot_share - count_error)
    )


def _with_running_key_counts(
    messages_df: DataFrame, rewrite_probability: float
) -> DataFrame:
    """Add each message's ``draw`` and its key's running counts of messages (``seen``) and ``rewrites``.

    Hot keys are counted in parallel over short time slices. Duplicate messages are collapsed first and
    expanded afterwards, so a large number of duplicates does not skew a single task either.
    """
    order_cols = ["arrival_ms", "input_ts", "seq"]
    copy_count = col("count")
    later_copies = col("later_copies")
    rewrite_flag = should_update_state("draw", rewrite_probability).cast("long")
    deduplicated_df = (
        messages_df.groupBy("msg_key", *order_cols)
        .count()
        .withColumn("draw", draw("seq"))
    )
    aggregates = {
        "seen": RunningAggregate(F.sum, copy_count),
        "rewrites": RunningAggregate(F.sum, copy_count * rewrite_flag),
    }
    running_counts_df = with_running_aggregates(
        deduplicated_df, ["msg_key"], order_cols, aggregates, width=_SLICE_MS
    )
    expanded_df = spread(running_counts_df, "later_copies", 0, copy_count - 1)
    return expanded_df.withColumns(
        {
            "seen": col("seen") - later_copies,
            "rewrites": col("rewrites") - later_copies * rewrite_flag,
        }
    )
