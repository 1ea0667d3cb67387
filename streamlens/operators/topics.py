"""Operators for topic dumps: partitioned logs whose rows are addressed by offset.

A dump may contain duplicates of rows that were fetched twice. These are identical in every column,
so deduplication happens after parsing, when each row has been reduced to a few integers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    format_string,
    lit,
    raise_error,
    shiftleft,
    sort_array,
    struct,
    when,
)

from streamlens.functions.keys import rekey
from streamlens.functions.numbers import ceil_div, floor_div
from streamlens.functions.offsets import bitmap_bit_mask, bitmap_word_index
from streamlens.functions.payloads import creation_time, parse_input, parse_output
from streamlens.operators.joins import null_safe_join
from streamlens.operators.ordered import RunningAggregate, with_running_aggregates
from streamlens.operators.rows import spread, with_columns_evaluated_once
from streamlens.storage import materialise

PARTITION = ("run_id", "part_no")
OFFSET_KEY = (*PARTITION, "log_offset")
TRANSACTION_KEY = (*PARTITION, "txn_id")
MESSAGE_KEY = ("run_id", "input_ts", "seq")


def decode_input(
    input_log: DataFrame, keyspace: int, *extra_cols: str, strict: bool = False
) -> DataFrame:
    """Decode input topic rows into keyed messages. Malformed rows have ``valid`` false and keep their ``raw_payload``.

    With ``strict``, a malformed payload fails the query instead. Supports batch and streaming input. Does not
    deduplicate, and passes ``extra_cols`` through.
    """
    message = col("message")
    is_valid = _has_message_id(message)
    if strict:
        error_message = format_string(
            "malformed payload in run %d, partition %d, offset %d", *OFFSET_KEY
        )
        is_valid = when(is_valid, True).otherwise(raise_error(error_message))
    return with_columns_evaluated_once(
        input_log, message=parse_input(col("payload"))
    ).select(
        *OFFSET_KEY,
        "append_ms",
        is_valid.alias("valid"),
        when(is_valid, message["input_ts"]).alias("input_ts"),
        when(is_valid, message["seq"]).alias("seq"),
        when(is_valid, rekey(message["seq"], keyspace)).alias("msg_key"),
        when(~is_valid, col("payload")).alias("raw_payload"),
        *extra_cols,
    )


def malformed(decoded: DataFrame) -> DataFrame:
    """Return the rows that ``decode_input`` could not parse, in the quarantine schema."""
    return decoded.filter(~col("valid")).select(*OFFSET_KEY, "raw_payload")


def parse_input_messages(input_log: DataFrame) -> DataFrame:
    """Return the parseable input rows, replacing the payload with ``input_ts`` and ``seq``. Does not deduplicate."""
    return _with_message_id(input_log, parse_input(col("payload")))


def parse_output_messages(output_log: DataFrame) -> DataFrame:
    """Return output rows with a message ID, replacing the payload with ``input_ts`` and ``seq``. Does not deduplicate."""
    return _with_message_id(
        drop_transaction_markers(output_log), parse_output(col("payload"))
    )


def drop_transaction_markers(output_log: DataFrame) -> DataFrame:
    """Remove transaction markers from the output topic, leaving the rows a read-uncommitted consumer sees."""
    return output_log.filter(col("marker").isNull()).drop("marker")


def decode_output(output_log: DataFrame) -> DataFrame:
    """Decode each data row's ``input_ts`` and its ``latency_ms`` from creation to append. Does not deduplicate.

    If the payload cannot be parsed, both are null and the payload is kept as ``raw_payload``.
    """
    decoded = with_columns_evaluated_once(
        drop_transaction_markers(output_log), input_ts=creation_time(col("payload"))
    )
    latency_ms = col("append_ms") - col("input_ts")
    raw_payload = when(col("input_ts").isNull(), col("payload"))
    return decoded.withColumns(
        {"latency_ms": latency_ms, "raw_payload": raw_payload}
    ).drop("payload")


def filter_decoded_rows(decoded: DataFrame) -> DataFrame:
    """Return the rows that ``decode_output`` parsed successfully."""
    return decoded.filter(col("input_ts").isNotNull()).drop("raw_payload")


def unreadable(decoded: DataFrame) -> DataFrame:
    """Return the distinct rows that ``decode_output`` could not parse, in the quarantine schema."""
    return (
        decoded.filter(col("input_ts").isNull())
        .select(*OFFSET_KEY, "raw_payload")
        .distinct()
    )


def transaction_ends(output_log: DataFrame) -> DataFrame:
    """Return the ``outcome`` and ``closed_ms`` of each closed transaction, taken from its lowest-offset marker."""
    markers = output_log.filter(col("marker").isNotNull() & col("txn_id").isNotNull())
    end_marker = struct(
        col("log_offset").alias("marker_offset"),
        col("marker").alias("outcome"),
        col("append_ms").alias("closed_ms"),
    )
    return (
        markers.groupBy(*TRANSACTION_KEY)
        .agg(F.min(end_marker).alias("end"))
        .select(*TRANSACTION_KEY, "end.*")
    )


def filter_committed_rows(df: DataFrame, txn_ends: DataFrame) -> DataFrame:
    """Return the rows of committed transactions, with the commit time as ``visible_ms``."""
    commits = txn_ends.filter(col("outcome") == "commit").select(
        *TRANSACTION_KEY, col("closed_ms").alias("visible_ms")
    )
    return null_safe_join(
        df.filter(col("txn_id").isNotNull()), commits, TRANSACTION_KEY
    )


def filter_visible_rows(df: DataFrame, txn_ends: DataFrame) -> DataFrame:
    """Return the rows a read-committed consumer sees, with the time they become visible as ``visible_ms``."""
    non_transactional = df.filter(col("txn_id").isNull()).withColumn(
        "visible_ms", col("append_ms")
    )
    return non_transactional.unionByName(filter_committed_rows(df, txn_ends))


def read_output(output_log: DataFrame, *, committed: bool = True) -> DataFrame:
    """Return the deduplicated data rows. With ``committed``, exclude rows of aborted and open transactions."""
    data_rows = drop_transaction_markers(output_log)
    if committed:
        data_rows = filter_visible_rows(
            data_rows, materialise(transaction_ends(output_log))
        )
    return data_rows.select(*OFFSET_KEY, "append_ms", "payload").distinct()


def transactions(output_log: DataFrame) -> DataFrame:
    """Return each transaction's record count, outcome and duration."""
    is_data = col("marker").isNull()
    txn_rows = output_log.filter(col("txn_id").isNotNull())
    deduplicated = txn_rows.select(
        *TRANSACTION_KEY, "log_offset", when(is_data, col("append_ms")).alias("data_ms")
    ).distinct()
    txn_stats = deduplicated.groupBy(*TRANSACTION_KEY).agg(
        count("data_ms").alias("records"), F.min("data_ms").alias("opened_ms")
    )
    return txn_stats.join(
        transaction_ends(output_log), list(TRANSACTION_KEY), "left"
    ).select(
        *TRANSACTION_KEY,
        "records",
        coalesce("outcome", lit("open")).alias("outcome"),
        "opened_ms",
        "closed_ms",
        (col("closed_ms") - col("opened_ms")).alias("duration_ms"),
    )


def get_first_offsets(log: DataFrame) -> DataFrame:
    """Return each partition's ``first_offset``."""
    return log.groupBy(*PARTITION).agg(F.min("log_offset").alias("first_offset"))


def get_end_offsets(log: DataFrame, after_ms: int | None = None) -> DataFrame:
    """Return each partition's end offset as the ``start_offset`` for a consumer that starts from the latest offset.

    Uses the end of the stored log or, if ``after_ms`` is given, the end offset as of ``after_ms`` into each run.
    """
    if after_ms == 0:
        log = log.limit(0)
    elif after_ms is not None:
        cutoffs = log.groupBy("run_id").agg(
            (F.min("append_ms") + after_ms).alias("attach_ms")
        )
        log = null_safe_join(log, materialise(cutoffs), ["run_id"]).filter(
            col("append_ms") < col("attach_ms")
        )
    return log.groupBy(*PARTITION).agg((F.max("log_offset") + 1).alias("start_offset"))


def filter_from_offsets(log: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Return the rows at or after each partition's ``start_offset``. Partitions without one are read in full."""
    is_in_range = col("start_offset").isNull() | (
        col("log_offset") >= col("start_offset")
    )
    return (
        null_safe_join(log, start_offsets, PARTITION, "left")
        .filter(is_in_range)
        .drop("start_offset")
    )


def collect_run_partitions(df: DataFrame) -> DataFrame:
    """Collect each run's ``partitions`` into an ascending array."""
    return df.groupBy("run_id").agg(
        sort_array(collect_set("part_no")).alias("partitions")
    )


def compute_high_offsets_by_tick(log: DataFrame, tick_ms: int) -> DataFrame:
    """Compute each partition's next offset to be written at every tick of its run, forward-filling idle ticks."""
    tick_aggs = [
        F.min("log_offset").alias("log_offset"),
        F.min("append_ms").alias("append_ms"),
        (F.max("log_offset") + 1).alias("reached"),
    ]
    active_ticks = materialise(
        log.groupBy(*PARTITION, ceil_div("append_ms", tick_ms).alias("tick")).agg(
            *tick_aggs
        )
    )
    first_tick = floor_div(F.min("append_ms"), tick_ms).alias("first_tick")
    tick_ranges = active_ticks.groupBy("run_id").agg(
        first_tick, F.max("tick").alias("last_tick")
    )
    tick_grid = spread(
        null_safe_join(get_first_offsets(active_ticks), tick_ranges, ["run_id"]),
        "tick",
        "first_tick",
        "last_tick",
    )
    default_offsets = tick_grid.select(
        *PARTITION, "tick", col("first_offset").alias("reached")
    )
    observed_offsets = active_ticks.select(*PARTITION, "tick", "reached")
    per_tick = (
        default_offsets.unionByName(observed_offsets)
        .groupBy(*PARTITION, "tick")
        .agg(F.max("reached").alias("reached"))
    )
    filled = with_running_aggregates(
        per_tick,
        PARTITION,
        ["tick"],
        {"high_offset": RunningAggregate(F.max, col("reached"))},
    )
    return filled.select(
        *PARTITION, (col("tick") * tick_ms).alias("tick_ms"), "high_offset"
    )


def check_offset_integrity(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report each partition's distinct offsets, duplicate rows, missing offsets, gaps, empty payloads and share of the run.

    Offsets are aggregated into 64-bit bitmasks on the map side, which detects duplicates and gaps without a sort.
    """
    run_key = [*by, "run_id"]
    partition_key = [*by, *PARTITION]
    present_mask = col("present")
    carry_bit = col("follows")
    offset_count = F.sum(bit_count(present_mask))
    range_count = F.sum(
        bit_count(
            present_mask.bitwiseAND(
                bitwise_not(shiftleft(present_mask, 1).bitwiseOR(carry_bit))
            )
        )
    )
    checks = (
        _build_offset_bitmasks(log, partition_key)
        .groupBy(*partition_key)
        .agg(
            offset_count.alias("offsets"),
            (F.sum("rows") - offset_count).alias("repeats"),
            (F.max("highest") - F.min("lowest") + 1 - offset_count).alias("missing"),
            (range_count - 1).alias("holes"),
            F.sum(bit_count("empty")).alias("empty_payloads"),
        )
    )
    run_share = col("offsets") / F.sum("offsets").over(Window.partitionBy(*run_key))
    return checks.withColumn("run_share", run_share)


def _build_offset_bitmasks(log: DataFrame, partition_key: Sequence[str]) -> DataFrame:
    """Build bitmasks of the ``present`` offsets and ``empty`` payloads for each 64-offset word.

    ``follows`` is a carry bit, set when the last offset of the previous word is present.
    """
    is_empty = coalesce(col("payload") == "", lit(True))
    if "marker" in log.columns:
        is_empty &= col("marker").isNull()
    word_index = bitmap_word_index("log_offset")
    words = explode(
        when(
            bitmap_bit_mask("log_offset") < 0, array(word_index, word_index + 1)
        ).otherwise(array(word_index))
    )
    is_in_word = col("word") == word_index
    bit_mask = when(is_in_word, bitmap_bit_mask("log_offset")).otherwise(0)
    return (
        log.withColumn("word", words)
        .groupBy(*partition_key, "word")
        .agg(
            bit_or(bit_mask).alias("present"),
            bit_or(when(is_empty, bit_mask).otherwise(0)).alias("empty"),
            F.max((~is_in_word).cast("long")).alias("follows"),
            count_if(is_in_word).alias("rows"),
            F.min("log_offset").alias("lowest"),
            F.max("log_offset").alias("highest"),
        )
    )


def _has_message_id(message: Column) -> Column:
    return message["input_ts"].isNotNull() & message["seq"].isNotNull()


def _with_message_id(log: DataFrame, message: Column) -> DataFrame:
    other_cols = [name for name in log.columns if name != "payload"]
    return (
        with_columns_evaluated_once(log, message=message)
        .filter(_has_message_id(col("message")))
        .select(*other_cols, "message.*")
    )
