"""End-to-end latency: the time from a message's creation until it appears in the output topic."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    element_at,
    get,
    inline,
    isnotnull,
    isnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    min_by,
    sort_array,
    struct,
    try_multiply,
    when,
)

from streamlens.functions.numbers import (
    Operand,
    div,
    floor_div,
    floor_to_multiple,
    to_column,
    truncated_mean,
)
from streamlens.operators.configs import (
    all_positive,
    parse_pipeline_settings,
    clear_config_field,
)
from streamlens.operators.joins import null_safe_join
from streamlens.operators.kills import summarise_kills
from streamlens.operators.ordered import (
    with_row_window,
    with_row_number,
    with_steady_state_flag,
)
from streamlens.operators.percentiles import compute_exact_distribution
from streamlens.operators.topics import (
    PARTITION,
    OFFSET_KEY,
    decode_output,
    get_first_offsets,
    filter_committed_rows,
    filter_decoded_rows,
    transaction_ends,
)
from streamlens.storage import materialise

_MAX_SKETCH_SIZE = 65_535


def compute_append_latencies(output_log_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the offset key, ``latency_ms`` and ``extra_cols`` of each distinct record, committed or not."""
    return (
        filter_decoded_rows(decode_output(output_log_df))
        .select(*OFFSET_KEY, "latency_ms", *extra_cols)
        .distinct()
    )


def compute_visibility_latencies(
    output_log_df: DataFrame, transaction_ends_df: DataFrame
) -> DataFrame:
    """Compute the creation-to-commit latency and commit wait time of each record in a committed transaction."""
    transactional_df = filter_decoded_rows(
        decode_output(output_log_df.filter(isnotnull("txn_id")))
    )
    committed_df = filter_committed_rows(
        transactional_df, materialise(transaction_ends_df)
    )
    visible_ms = col("visible_ms")
    durations = {
        "latency_ms": visible_ms - col("input_ts"),
        "commit_wait_ms": visible_ms - col("append_ms"),
    }
    return (
        committed_df.select(*OFFSET_KEY, "input_ts", "append_ms", "visible_ms")
        .distinct()
        .withColumns(durations)
    )


def sample_by_tick(decoded_df: DataFrame, ticks_per_second: int) -> DataFrame:
    """Sample the first record per partition and tick from ``decode_output``, simulating a polling consumer.

    All malformed rows are passed through, so they can be quarantined without parsing the topic again.
    """
    tick = floor_div(col("append_ms") * ticks_per_second, 1000).alias("tick")
    malformed_offset = when(isnull("input_ts"), col("log_offset")).alias(
        "unreadable_offset"
    )
    first_values = (
        min_by(name, "log_offset").alias(name)
        for name in ("log_offset", "input_ts", "append_ms", "latency_ms")
    )
    return (
        decoded_df.groupBy(*PARTITION, tick, malformed_offset, "raw_payload")
        .agg(*first_values)
        .drop("tick", "unreadable_offset")
    )


def is_on_stride(resolution: Operand) -> Column:
    """Return whether the row is sampled when skipping ``resolution`` offsets before each read from ``first_offset``."""
    skip_count = to_column(resolution)
    return (col("log_offset") - col("first_offset")) % (skip_count + 1) == skip_count


def sample_by_stride(log_df: DataFrame, strides_df: DataFrame) -> DataFrame:
    """Sample each partition at a fixed stride, using its ``first_offset`` and ``resolution`` from ``strides_df``.

    Apply this before decoding, so that only the sampled payloads are parsed.
    """
    return (
        null_safe_join(log_df, materialise(strides_df), PARTITION)
        .filter(is_on_stride("resolution"))
        .select(*log_df.columns)
    )


def compute_committed_strides(runs_df: DataFrame) -> DataFrame:
    """Compute the sampling ``resolution`` for each transactional run.

    The stride scales with the run's expected output: a fifth of a second of output for a map operator,
    and 200 results per overlapping window for a window operator.
    """
    settings_df = parse_pipeline_settings(
        runs_df, "transactional", "operator_name", "window_ms", "slide_ms", "rate"
    )
    window_stride = try_multiply(div("window_ms", "slide_ms"), lit(200))
    resolution = (
        when(col("operator_name") == "window", window_stride).otherwise(div("rate", 5))
        + 1
    )
    eligible_runs_df = settings_df.filter(
        col("transactional") & all_positive("window_ms", "slide_ms", "rate")
    )
    return eligible_runs_df.select("run_id", resolution.alias("resolution"))


def sample_committed_latencies(
    output_log_df: DataFrame, strides_df: DataFrame
) -> DataFrame:
    """Compute visibility latencies for records sampled at the strides from ``compute_committed_strides``."""
    sampled_df = sample_by_stride(
        output_log_df,
        null_safe_join(get_first_offsets(output_log_df), strides_df, ["run_id"]),
    )
    return compute_visibility_latencies(sampled_df, transaction_ends(output_log_df))


def pivot_samples_by_partition(
    samples_df: DataFrame, partitions_df: DataFrame
) -> DataFrame:
    """Pivot the samples of a run's partitions into one ``report_line`` per ``sample_no``, numbered by creation time.

    The report is truncated to the shortest partition. ``visible_ms`` defaults to 0 if the column is missing.
    """
    visible_ms = col("visible_ms") if "visible_ms" in samples_df.columns else lit(0)
    cell = struct(
        "part_no",
        concat_ws("\t", "input_ts", "append_ms", visible_ms, "latency_ms").alias(
            "text"
        ),
    )
    numbered_df = with_row_number(
        samples_df, PARTITION, ["input_ts", "log_offset"], "sample_no"
    )
    lines_df = numbered_df.groupBy("run_id", "sample_no").agg(
        sort_array(collect_list(cell)).alias("cells")
    )
    joined_df = null_safe_join(
        lines_df,
        partitions_df.select("run_id", F.size("partitions").alias("width")),
        ["run_id"],
    )
    return joined_df.filter(F.size("cells") == col("width")).select(
        "run_id", "sample_no", array_join("cells.text", "\t").alias("report_line")
    )


def compute_steady_state_latency(
    samples_df: DataFrame,
    warmup_rows: int,
    cooldown_rows: int,
    by: Sequence[str] = PARTITION,
) -> DataFrame:
    """Compute the truncated mean latency ``by`` partition or run, excluding each partition's warm-up and cool-down."""
    flagged_df = with_steady_state_flag(
        samples_df, PARTITION, ["input_ts", "log_offset"], warmup_rows, cooldown_rows
    )
    steady_latency = when(col("steady"), col("latency_ms"))
    return flagged_df.groupBy(*by).agg(
        count(steady_latency).alias("samples"),
        truncated_mean(steady_latency).alias("mean_latency"),
    )


def compute_rolling_stats(latencies_df: DataFrame, window_size: int) -> DataFrame:
    """Compute the rolling mean and median (both truncated) and p99 of each partition's last ``window_size`` latencies."""

    def collect_recent_latencies(window: WindowSpec) -> dict[str, Column]:
        return {
            "recent": collect_list("latency_ms").over(
                window.rowsBetween(1 - window_size, 0)
            )
        }

    windowed_df = with_row_window(
        latencies_df,
        PARTITION,
        ["log_offset"],
        collect_recent_latencies,
        before=window_size - 1,
    )
    sorted_df = windowed_df.select(
        *OFFSET_KEY, F.size("recent").alias("n"), sort_array("recent").alias("recent")
    )

    def get_latency_at(position: Column) -> Column:
        return element_at("recent", position.cast("int"))

    n = col("n")
    return sorted_df.select(
        *OFFSET_KEY,
        "n",
        _truncated_array_mean(col("recent"), window_size).alias("latency_mean"),
        div(get_latency_at(div(n + 1, 2)) + get_latency_at(div(n, 2) + 1), 2).alias(
            "latency_median"
        ),
        get_latency_at(div(n * 99 + 99, 100)).alias("latency_p99"),
    )


def aggregate_latency_per_second(latencies_df: DataFrame) -> DataFrame:
    """Aggregate latency by partition and second of append time."""
    return latencies_df.groupBy(
        *PARTITION, floor_to_multiple("append_ms", 1000).alias("second_ms")
    ).agg(
        count("*").alias("n"),
        F.min("latency_ms").alias("min_latency"),
        avg("latency_ms").alias("mean_latency"),
        F.max("latency_ms").alias("max_latency"),
    )


def latency_merge_aggregates() -> list[Column]:
    """Return aggregate expressions that merge ``aggregate_latency_per_second`` results from disjoint sets of records."""
    return [
        F.sum("n").alias("n"),
        F.min("min_latency").alias("min_latency"),
        (F.sum(col("mean_latency") * col("n")) / F.sum("n")).alias("mean_latency"),
        F.max("max_latency").alias("max_latency"),
    ]


def summarise_latency_by_failure_phase(
    latencies_df: DataFrame, kills_df: DataFrame, recovery_ms: int
) -> DataFrame:
    """Compute each run's exact latency distribution before, during and after recovery.

    The recovery phase lasts from the first kill until ``recovery_ms`` after the last kill.
    """
    append_ms = col("append_ms")
    phase = (
        when(append_ms > col("last_kill_ms") + recovery_ms, "after")
        .when(append_ms > col("first_kill_ms"), "recovery")
        .otherwise("before")
    )
    labelled_df = null_safe_join(
        latencies_df, summarise_kills(kills_df), ["run_id"], "left"
    ).withColumns({"phase": phase, "count": lit(1)})
    return compute_exact_distribution(
        labelled_df, ["run_id", "phase"], "latency_ms", (50, 99)
    ).select(
        "run_id",
        "phase",
        "n",
        col("mean").alias("mean_latency"),
        "p50",
        "p99",
        col("max").alias("max_latency"),
    )


def measure_latency_recovery(
    latencies_df: DataFrame, kills_df: DataFrame, percent: int
) -> DataFrame:
    """Return each run's baseline latency and the seconds after its first kill at which latency degraded and recovered.

    Only runs with a kill are included. The baseline, ``normal_latency``, is the given percentile up to the
    first kill. A second is slow if most records in any one partition exceed the baseline.
    """
    first_kills_df = summarise_kills(kills_df).select(
        "run_id", col("first_kill_ms").alias("kill_ms")
    )
    ms_since_kill = col("append_ms") - col("kill_ms")
    bucket_keys = {"second_no": div(ms_since_kill - 1, 1000), "part_no": col("part_no")}
    post_kill_keys = (
        when(ms_since_kill > 0, value).alias(name)
        for name, value in bucket_keys.items()
    )
    joined_df = null_safe_join(latencies_df, first_kills_df, ["run_id"])
    histogram_df = materialise(
        joined_df.groupBy("run_id", "kill_ms", *post_kill_keys, "latency_ms").count()
    )

    pre_kill_df = compute_exact_distribution(
        histogram_df.filter(isnull("second_no")), ["run_id"], "latency_ms", [percent]
    )
    baseline_df = materialise(
        pre_kill_df.select("run_id", col(f"p{percent}").alias("normal_latency"))
    )
    slow_count = F.sum(
        when(col("latency_ms") > col("normal_latency"), col("count")).otherwise(0)
    )
    per_second_df = (
        null_safe_join(
            histogram_df.filter(isnotnull("second_no")), baseline_df, ["run_id"]
        )
        .groupBy("run_id", *bucket_keys)
        .agg((2 * slow_count > F.sum("count")).alias("is_slow"))
        .groupBy("run_id", "second_no")
        .agg(bool_or("is_slow").alias("is_slow"))
    )
    second_no = col("second_no")
    is_slow = col("is_slow")
    first_slow_second = F.min(when(is_slow, second_no)).over(
        Window.partitionBy("run_id")
    )
    recovery_second = F.min(
        when(~is_slow & (second_no > col("first_slow_second")), second_no)
    ).alias("caught_up_second")
    recovery_df = (
        per_second_df.withColumn("first_slow_second", first_slow_second)
        .groupBy("run_id", "first_slow_second")
        .agg(recovery_second)
    )
    return (
        histogram_df.select("run_id", "kill_ms")
        .distinct()
        .join(baseline_df, "run_id", "left")
        .join(recovery_df, "run_id", "left")
    )


def compare_systems(latencies_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Compare each system's exact latency percentiles with the best system's, for setups run by multiple systems."""
    group_cols = ["setup", "system_name"]
    systems_df = parse_pipeline_settings(runs_df, "system_name").select(
        "run_id",
        clear_config_field(col("config"), "system_name").alias("setup"),
        "system_name",
    )
    histogram_df = materialise(latencies_df.groupBy("run_id", "latency_ms").count())
    measured_runs_df = systems_df.join(
        histogram_df.select("run_id").distinct(), "run_id"
    )
    run_counts_df = measured_runs_df.groupBy(*group_cols).agg(count("*").alias("runs"))
    distribution_df = compute_exact_distribution(
        null_safe_join(histogram_df, systems_df, ["run_id"]),
        group_cols,
        "latency_ms",
        (50, 99),
    )

    setup_window = Window.partitionBy("setup")
    overheads = {
        f"{name}_overhead": col(name) - F.min(name).over(setup_window)
        for name in ("p50", "p99")
    }
    comparison_df = distribution_df.join(run_counts_df, group_cols).withColumns(
        {"systems": count("*").over(setup_window), **overheads}
    )
    return comparison_df.filter(col("systems") > 1).select(
        *group_cols, "runs", "n", "p50", "p99", *overheads
    )


def compute_sampling_error(
    output_log_df: DataFrame, resolutions: Sequence[int]
) -> DataFrame:
    """Compare the latency of the stride sample with that of all records, per run and resolution, in a single pass."""

    def build_sample_stats(resolution: int) -> Column:
        sampled_latency = when(is_on_stride(resolution), col("latency_ms"))
        return struct(
            lit(resolution).alias("resolution"),
            count(sampled_latency).alias("samples"),
            avg(sampled_latency).alias("sample_mean"),
            F.max(sampled_latency).alias("sample_max"),
        )

    per_run_df = (
        null_safe_join(
            compute_append_latencies(output_log_df),
            materialise(get_first_offsets(output_log_df)),
            PARTITION,
        )
        .groupBy("run_id")
        .agg(
            array(*map(build_sample_stats, resolutions)).alias("strides"),
            avg("latency_ms").alias("full_mean"),
            F.max("latency_ms").alias("full_max"),
        )
    )
    return per_run_df.select("run_id", inline("strides"), "full_mean", "full_max")


def compute_approx_percentiles(
    latencies_df: DataFrame, per_mille: Sequence[int], rank_error: float
) -> DataFrame:
    """Estimate latency percentiles per run and across all runs (null ``run_id``) using mergeable KLL sketches.

    The sketches store 64-bit integers, so each result is an observed latency. They are randomised, and sized
    so that a rank is off by ``rank_error`` times the group size only with negligible probability.
    """
    sorted_levels = sorted(per_mille)
    sketch_size = min(_MAX_SKETCH_SIZE, math.ceil(16 / rank_error))
    sketch = kll_sketch_agg_bigint("latency_ms", sketch_size)
    estimates = kll_sketch_get_quantile_bigint(
        sketch, lit([level / 1000 for level in sorted_levels])
    )
    rollup_df = latencies_df.rollup("run_id").agg(
        count("*").alias("n"), estimates.alias("latency_ms")
    )
    quantiles = arrays_zip(lit(sorted_levels).alias("per_mille"), "latency_ms")
    return rollup_df.select("run_id", "n", inline(quantiles)).select(
        "run_id", "per_mille", "n", "latency_ms"
    )


def _truncated_array_mean(values: Column, max_size: int) -> Column:
    """Return a short array's mean, rounded toward zero. Sums quotients and remainders separately to avoid overflow."""
    size = F.size(values)
    items = [coalesce(get(values, index), lit(0)) for index in range(max_size)]
    remainder_sum = sum(item % size for item in items)
    floored_mean = sum(div(item, size) for item in items) + floor_div(
        remainder_sum, size
    )
    return floored_mean + ((floored_mean < 0) & (remainder_sum % size != 0)).cast(
        "long"
    )
