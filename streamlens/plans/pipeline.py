"""Define a pipeline and execute it over a stream of the input topic."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamWriter

from streamlens import storage
from streamlens.functions.keys import (
    key_after_stages,
    window_output_key,
    deterministic_random,
    should_update_state,
)
from streamlens.functions.payloads import format_output
from streamlens.operators.joins import null_safe_join
from streamlens.operators.keyed import propagate_through_stages
from streamlens.operators.rows import create_empty_df
from streamlens.operators.topics import PARTITION, OFFSET_KEY, decode_input, malformed
from streamlens.operators.windows import (
    PANE_KEY,
    Clock,
    SlidingWindow,
    clock_time,
    get_latest_per_pane,
    get_latest_per_window,
    count_and_latest_merge_aggregates,
)
from streamlens.session import get_trigger_interval
from streamlens.sinks.folder import JobFolder
from streamlens.sinks.topic import StoredTopic
from streamlens.streaming.runner import (
    finalise_windows,
    run_concurrently,
    run_queries,
    start,
)
from streamlens.streaming.seen_offsets import deduplicate_by_offset
from streamlens.streaming.watermarks import get_latest_with_watermark

_INTERRUPTION_MESSAGE = "the job was interrupted on purpose"


@dataclass(frozen=True)
class Pipeline:
    """The topology and settings of a job.

    Attributes:
        depth: The number of stages between the source and the sink.
        keyspace: The number of distinct keys.
        keyed: Whether each stage maintains keyed state and re-keys its messages, or only forwards them.
        window: If set, the last stage is a sliding window that keeps the latest message, instead of a map.
        clock: The time semantics used to assign messages to windows.
        exactly_once: Whether a map job writes each message exactly once, or may write duplicates after a failure.
        rewrite_probability: The fraction of messages that update their key's state.
        slots: The number of state slots per partition in each forward map stage.
        random: Whether each map stage generates a random number per message.
        timed: Whether each map stage records the processing time.
        function: A function that each map stage applies to the processing time. The values produced by ``random``,
            ``timed`` and ``function`` are deterministic on replay and are written to ``stage_values``.
        topic: Whether a map job writes to a topic with its own offsets and append times, like ``output_log``.
    """

    depth: int = 1
    keyspace: int = 1000
    keyed: bool = True
    window: SlidingWindow | None = None
    clock: Clock = "event"
    exactly_once: bool = True
    rewrite_probability: float = 0.0001
    slots: int | None = None
    random: bool = False
    timed: bool = False
    function: Callable[[Column], Column] | None = None
    topic: bool = False

    def __post_init__(self) -> None:
        if self.depth < 1 or self.keyspace < 1:
            raise ValueError("a pipeline needs at least one stage and one key")
        if self.window and not self.exactly_once:
            raise ValueError(
                "windows count their messages, so they need exactly-once processing"
            )
        if self.topic and (self.window or not self.exactly_once):
            raise ValueError("only an exactly-once map job writes a topic")
        if self.slots and self.keyed:
            raise ValueError("only forward stages have slots")

    @property
    def map_depth(self) -> int:
        """The number of map stages."""
        return self.depth - (self.window is not None)

    @property
    def rekeying_stages(self) -> int:
        """The number of map stages that re-key messages."""
        return self.map_depth if self.keyed else 0

    def map_stages(self, messages: DataFrame) -> DataFrame:
        """Apply all map stages to a batch or streaming DataFrame of messages.

        A stage's output does not depend on its state, so no shuffle is needed between stages.
        """
        if self.rekeying_stages == 0:
            return messages
        return messages.withColumn(
            "msg_key", key_after_stages("msg_key", self.keyspace, self.rekeying_stages)
        )

    def stage_values(self, now_ms: Column) -> dict[str, Column]:
        """Return the columns a stage computes per message. Input rows must have ``seq`` and ``stage_no``."""
        values = (
            {"random_no": F.hash(deterministic_random("seq"), "stage_no")}
            if self.random
            else {}
        )
        values |= {"now_ms": now_ms} if self.timed else {}
        return values | ({"derived": self.function(now_ms)} if self.function else {})

    def endless(self, messages: DataFrame, delay_ms: int = 1) -> DataFrame:
        """Apply the pipeline as a plain transformation of an unbounded message stream, such as ``rate_source``.

        Windows are closed by a watermark with a delay of ``delay_ms``. Each result includes a JSON ``payload`` and
        can be written to any of the streaming sinks.
        """
        results = self.map_stages(messages)
        if self.window:
            keys, passthrough_columns = (
                (["msg_key"], []) if self.keyed else ([], ["msg_key"])
            )
            timestamp = clock_time(self.clock, "arrival_ms")
            windows = get_latest_with_watermark(
                results, keys, timestamp, self.window, delay_ms, *passthrough_columns
            )
            results = windows.withColumn(
                "msg_key", window_output_key("msg_key", "n", self.keyspace)
            )
        return results.withColumn(
            "payload", format_output("input_ts", "seq", "msg_key")
        )


class PipelineJob:
    """Runs a ``Pipeline``, storing its ``quarantine``, state and output in a job folder."""

    RECORDS = "run_id long, part_no int, log_offset long, msg_key long, payload string"
    REJECTS = "run_id long, part_no int, log_offset long, raw_payload string"
    _KEY_STATE = "run_id long, stage_no int, msg_key long, n_seen long, n_rewrites long"
    _SLOT_STATE = (
        "run_id long, part_no int, stage_no int, slot int, n_seen long, n_rewrites long"
    )
    _KEYED_PANES = "msg_key long, latest struct<input_ts: long, seq: long>"
    _FORWARD_PANES = "latest struct<input_ts: long, seq: long, msg_key: long>"

    def __init__(self, pipeline: Pipeline, folder: JobFolder) -> None:
        self._pipeline = pipeline
        self._folder = folder
        self._last_fired = -1
        self._quarantine = folder.versioned("quarantine")
        self._output = folder.versioned("output")
        self._topic = StoredTopic(folder, "output_log.parquet")
        self._slot_state = folder.keyed_table(
            "slot_state", self._SLOT_STATE, [*PARTITION, "stage_no", "slot"]
        )
        self._key_state = folder.keyed_table(
            "key_state", self._KEY_STATE, ["run_id", "stage_no", "msg_key"]
        )
        self._window_keys = ["run_id", "msg_key"] if pipeline.keyed else ["run_id"]
        pane_fields = self._KEYED_PANES if pipeline.keyed else self._FORWARD_PANES
        pane_schema = (
            f"run_id long, first_window long, last_window long, n long, {pane_fields}"
        )
        self._panes = folder.keyed_table(
            "open_windows", pane_schema, [*self._window_keys, *PANE_KEY]
        )

    def run(self, input_log: DataFrame, *, end_of_input: bool = True) -> DataFrame:
        """Process all available input, or run until stopped in ``continuous_mode``, and return the ``output``."""
        continuous = get_trigger_interval(self._folder.spark) is not None
        run_queries(
            self._folder, pipeline=self.writer(input_log, continuous=continuous)
        )
        return self.output(end_of_input=end_of_input)

    def interrupt(self, input_log: DataFrame) -> None:
        """Start an exactly-once job and inject a failure after it commits about half of its first micro-batch.

        ``run`` then recovers as it would from any crash. Has no effect on a job that is already past that point.
        """
        handler = deduplicate_by_offset(self._folder, self._handle_batch)

        def fail_halfway(batch: DataFrame, _: int) -> None:
            mid_offset = F.min("log_offset") / 2 + F.max("log_offset") / 2
            midpoints = storage.materialise(
                batch.groupBy(*PARTITION).agg(mid_offset.alias("middle"))
            )
            handler(
                self._decode(
                    null_safe_join(batch, midpoints, PARTITION).filter(
                        "log_offset <= middle"
                    )
                ),
                0,
            )
            raise InterruptedError(_INTERRUPTION_MESSAGE)

        if storage.exists(self._folder.spark, self._folder.path("_interrupted")):
            return
        writer = _with_read_time(input_log).writeStream.foreachBatch(fail_halfway)
        try:
            start(self._folder, "pipeline", writer).awaitTermination()
        except StreamingQueryException as exc:
            if f"InterruptedError: {_INTERRUPTION_MESSAGE}" not in str(exc):
                raise
        storage.write_bytes(self._folder.spark, self._folder.path("_interrupted"), b"")

    def writer(
        self, input_log: DataFrame, *, continuous: bool = True
    ) -> DataStreamWriter:
        """Build the stream writer that runs the job over the input topic.

        If ``continuous`` is set, processing-time windows are written as they end, even when no input arrives.
        """
        decoded = self._decode(_with_read_time(input_log))
        if not self._pipeline.exactly_once:
            return decoded.writeStream.foreachBatch(self._handle_with_copies)
        handler = deduplicate_by_offset(self._folder, self._handle_batch)
        has_processing_time_windows = (
            self._pipeline.window is not None and self._pipeline.clock == "processing"
        )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            if not (has_processing_time_windows and batch.isEmpty()):
                handler(
                    batch, batch_id + 1
                )  # Version 0 is reserved for the partial batch written by interrupt()
            if has_processing_time_windows and continuous:
                self._fire_ended_windows()

        return (
            _with_heartbeat(decoded) if has_processing_time_windows else decoded
        ).writeStream.foreachBatch(write_batch)

    def output(self, *, end_of_input: bool = True) -> DataFrame:
        """Return the job's output records with their JSON ``payload``. ``end_of_input`` closes any open windows."""
        if self._pipeline.window:
            keys = [*self._window_keys, "window_start_ms"]
            return finalise_windows(
                self._folder, self._windows(self._panes.read()), keys, end_of_input
            )
        if self._pipeline.topic:
            return self._topic.read()
        if self._pipeline.exactly_once:
            return self._output.read(self.RECORDS)
        spark = self._folder.spark
        path = self._output.path
        output_exists = storage.exists(spark, path)
        return (
            spark.read.schema(self.RECORDS).parquet(path)
            if output_exists
            else create_empty_df(spark, self.RECORDS)
        )

    def rejects(self) -> DataFrame:
        """Return the rows that were quarantined because of a malformed payload."""
        return self._quarantine.read(self.REJECTS)

    def key_state(self) -> DataFrame:
        """Return cumulative message and state update counts per key and re-keying stage (numbered from 1)."""
        return self._key_state.read()

    def slot_state(self) -> DataFrame:
        """Return cumulative message and state update counts per partition, forward stage and slot."""
        return self._slot_state.read()

    def _decode(self, df: DataFrame) -> DataFrame:
        return decode_input(df, self._pipeline.keyspace, "read_ms")

    def _handle_with_copies(self, batch: DataFrame, version: int) -> None:
        with storage.cached(batch):
            self._handle_batch(batch, version)

    def _handle_batch(self, decoded: DataFrame, version: int) -> None:
        pipeline = self._pipeline
        step_conditions = {
            self._update_key_state: pipeline.rekeying_stages,
            self._update_slot_state: pipeline.map_depth and pipeline.slots,
            self._write_stage_values: pipeline.map_depth
            and (pipeline.random or pipeline.timed or pipeline.function),
            self._update_windows if pipeline.window else self._emit: True,
        }
        steps = [
            partial(step, decoded.filter("valid"), version)
            for step, enabled in step_conditions.items()
            if enabled
        ]
        run_concurrently(
            self._folder.spark,
            [*steps, partial(self._quarantine.write, malformed(decoded), version)],
        )

    def _uses(self, messages: DataFrame, *keys: Column | str) -> DataFrame:
        updates_state = should_update_state(
            deterministic_random("seq").cast("long") + 2**31,
            self._pipeline.rewrite_probability,
        )
        return messages.groupBy(*keys).agg(
            count("*").alias("n_seen"), count_if(updates_state).alias("n_rewrites")
        )

    def _in_every_stage(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "stage_no", explode(sequence(lit(1), lit(self._pipeline.map_depth)))
        )

    def _update_key_state(self, messages: DataFrame, version: int) -> None:
        key_counts = self._uses(messages, "run_id", "msg_key")
        stage_counts = propagate_through_stages(
            key_counts,
            ["run_id"],
            self._pipeline.keyspace,
            self._pipeline.rekeying_stages,
        )
        self._key_state.accumulate(
            stage_counts.withColumn("stage_no", col("stage_no") + 1),
            _state_usage_aggregates(),
            version,
        )

    def _update_slot_state(self, messages: DataFrame, version: int) -> None:
        slot = pmod("msg_key", lit(self._pipeline.slots)).cast("int").alias("slot")
        stage_counts = self._in_every_stage(self._uses(messages, *PARTITION, slot))
        self._slot_state.accumulate(stage_counts, _state_usage_aggregates(), version)

    def _write_stage_values(self, messages: DataFrame, version: int) -> None:
        values = self._pipeline.stage_values(col("read_ms"))
        values_df = (
            self._in_every_stage(messages)
            .withColumns(values)
            .select(*OFFSET_KEY, "stage_no", *values)
        )
        self._folder.versioned("stage_values").write(values_df, version)

    def _update_windows(self, messages: DataFrame, version: int) -> None:
        passthrough_columns = [] if self._pipeline.keyed else ["msg_key"]
        timestamp = (
            "read_ms"
            if self._pipeline.clock == "processing"
            else clock_time(self._pipeline.clock, "append_ms")
        )
        mapped = self._pipeline.map_stages(messages)
        panes = get_latest_per_pane(
            mapped,
            self._window_keys,
            timestamp,
            self._pipeline.window,
            *passthrough_columns,
        )
        self._panes.accumulate(panes, count_and_latest_merge_aggregates(), version)

    def _fire_ended_windows(self) -> None:
        """Write the processing-time windows that have ended. They are final, as no later batch can fall into them."""
        window = self._pipeline.window
        last_ended = (time.time_ns() // 1_000_000 - window.size_ms) // window.slide_ms
        clamped_bounds = {
            "first_window": greatest("first_window", lit(self._last_fired + 1)),
            "last_window": least("last_window", lit(last_ended)),
        }
        is_due = (col("last_window") > self._last_fired) & (
            col("first_window") <= last_ended
        )
        if not (panes := self._panes.read().filter(is_due)).isEmpty():
            ended_windows = self._windows(panes.withColumns(clamped_bounds))
            table = self._folder.keyed_table(
                "windows", ended_windows.schema, [*self._window_keys, "window_start_ms"]
            )
            table.replace(ended_windows, among=ended_windows.limit(0))
        self._last_fired = last_ended

    def _emit(self, messages: DataFrame, version: int) -> None:
        records = self._pipeline.map_stages(messages).withColumn(
            "payload", format_output("input_ts", "seq", "msg_key")
        )
        if self._pipeline.topic:
            delay_ms = greatest(
                unix_millis(current_timestamp()) - col("read_ms"), lit(0)
            )
            append_ms = (col("append_ms") + delay_ms).alias("append_ms")
            self._topic.append(
                records.select(*OFFSET_KEY, append_ms, "payload"), version
            )
        elif self._pipeline.exactly_once:
            self._output.write(
                records.select(*OFFSET_KEY, "msg_key", "payload"), version
            )
        else:
            records.select(*OFFSET_KEY, "msg_key", "payload").write.mode(
                "append"
            ).parquet(self._output.path)

    def _windows(self, panes: DataFrame) -> DataFrame:
        windows = get_latest_per_window(
            panes, self._window_keys, self._pipeline.window, self._pipeline.clock
        )
        rekeyed = windows.withColumn(
            "out_key", window_output_key("msg_key", "n", self._pipeline.keyspace)
        )
        return rekeyed.withColumn(
            "payload", format_output("input_ts", "seq", "out_key")
        )


def _state_usage_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_seen", "n_rewrites")]


def _with_read_time(stream: DataFrame) -> DataFrame:
    """Add the processing time as ``read_ms``.

    It must be added on the stream to be deterministic on replay: Spark checkpoints the timestamp with each
    micro-batch's offsets.
    """
    return stream.withColumn("read_ms", clock_time("processing", "append_ms"))


def _with_heartbeat(stream: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger, even without new input. Adds no rows."""
    heartbeats = (
        stream.sparkSession.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return stream.unionByName(
        heartbeats.filter("value < 0").select("value"), allowMissingColumns=True
    ).drop("value")
