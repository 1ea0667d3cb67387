r"""Chat formatting from event logs: replay each message's events, then render the final conversation.

A turn is rendered as ``<|im_start|>role\ntext<|im_end|>\n``. In roles and texts, backslashes are doubled and
``<|`` is escaped as ``<\|``. This prevents control token injection and keeps the original text recoverable.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    lit,
    row_number,
)

from streamlens.llm.batches import Batches, Columns, map_partitions, numbers, transpose
from streamlens.llm.tables import broadcast_if_small, save

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
TURNS_PER_PART = 256

_EVENT_COLUMNS = (
    "conv_id",
    "part",
    "turn",
    "message_id",
    "seq",
    "kind",
    "role",
    "text",
)
_PARTS_SCHEMA = "conv_id long, part long, text string, loss_spans array<struct<start: long, end: long>>"
_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"\\(.)")
_ROWS_PER_BATCH = 256


def turns_to_events(
    turns: DataFrame, *, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to an event log with one message per row.

    Rows with the same turn number, including duplicates, remain separate messages ordered by role and text.
    The result is already partitioned for ``format_chats``, so chaining the two shuffles the texts only once.
    """
    part = _part_index(turns_per_part)
    sort_cols = [coalesce(name, lit("")) for name in ("role", "text")]
    turn_window = Window.partitionBy("conv_id", part, "turn").orderBy(*sort_cols)
    typed_df = turns.select(
        col("conv_id").cast("long"), col("turn").cast("long"), "role", "text"
    )
    return typed_df.repartition("conv_id", part).withColumns(
        {
            "message_id": row_number().over(turn_window),
            "seq": lit(0),
            "kind": lit(MESSAGE),
        }
    )


def split_by_conversation_length(
    df: DataFrame, *, turns_per_part: int = TURNS_PER_PART
) -> tuple[DataFrame, DataFrame]:
    """Split turns or events into single-part and multi-part conversations. Only ids are aggregated."""
    parts = df.select("conv_id", _part_index(turns_per_part)).distinct()
    multi_part_df = (
        parts.groupBy(col("conv_id").alias("long_id")).count().filter("count > 1")
    )
    long_ids = broadcast_if_small(save(multi_part_df.select("long_id")))
    join_condition = df["conv_id"].eqNullSafe(long_ids["long_id"])
    return df.join(long_ids, join_condition, "left_anti"), df.join(
        long_ids, join_condition, "left_semi"
    )


def format_chats(
    events: DataFrame,
    *,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render an event log of (``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role``, ``text``).

    Messages are ordered by ``turn`` and then ``message_id``, and their events are applied in ``seq`` order. A
    ``message``, ``edit`` or ``regenerate`` replaces the current text, a ``delta`` appends to it, and a ``delete``
    removes the message until it is replaced. The latest non-empty role is used. Other event kinds are ignored,
    duplicate events are applied once, and ties in ``seq`` are ordered with deltas last, then by kind, role and text.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``: the code point ranges of ``text`` that hold messages
    from ``trained_role``. A part covers ``turns_per_part`` turn numbers, so most conversations produce one row, while
    a very long one is distributed across tasks and is rebuilt by concatenating its parts in order. A message is never
    split. Null roles and texts are treated as empty, null sort keys come last, and events with a null ``conv_id``
    are grouped into one conversation.
    """
    sort_keys = ["conv_id", "part", "turn", "message_id", "seq"]
    valid_events = events.filter(
        col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE)
    ).select(
        *(col(name).cast("long") for name in ("conv_id", "turn", "seq")),
        *(col(name).cast("string") for name in ("kind", "role")),
        "message_id",
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    sorted_events = (
        valid_events.repartition("conv_id", _part_index(turns_per_part))
        .withColumn("part", _part_index(turns_per_part))
        .sortWithinPartitions(
            *map(asc_nulls_last, sort_keys),
            col("kind") == DELTA,
            "kind",
            "role",
            "text",
        )
    )
    return map_partitions(
        sorted_events, partial(_render_parts, trained_role=trained_role), _PARTS_SCHEMA
    )


def digest_formatted_chats(
    parts: DataFrame, *, one_part_each: bool = False
) -> DataFrame:
    """Parse the output of ``format_chats`` and hash each conversation, to verify what the trainer will receive.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, newline, text, newline per turn), ``loss_chars`` and
    ``loss_sha256`` (over the unescaped text in the loss spans), and ``formatted_chars``. Hashing is sequential, so
    each conversation is processed by a single task, one part at a time. Set ``one_part_each`` to skip the shuffle
    when every conversation has a single part, as in the first result of ``split_by_conversation_length``.
    """
    if not one_part_each:
        parts = parts.repartition("conv_id").sortWithinPartitions(
            "conv_id", asc_nulls_last("part")
        )
    return map_partitions(parts, _digest_conversations, _DIGESTS_SCHEMA)


def escape(text: str) -> str:
    """Escape ``text`` so that it can be placed safely between control tokens."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Recover the original role or text from its escaped form."""
    return _ESCAPE_SEQUENCE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a rendered conversation."""
    for turn in formatted.split(TURN_END)[:-1]:
        role, _, text = turn.removeprefix(TURN_START).partition("\n")
        yield unescape(role), unescape(text)


def _part_index(turns_per_part: int) -> Column:
    return call_function("div", col("turn").cast("long"), lit(turns_per_part))


def _event_field_getter(*names: str) -> itemgetter:
    return itemgetter(*map(_EVENT_COLUMNS.index, names))


def _render_parts(batches: Batches, trained_role: str) -> Iterator[Columns]:
    parts = groupby(
        _iter_rows(batches, *_EVENT_COLUMNS), _event_field_getter("conv_id", "part")
    )
    return _batch_rows(
        (*key, *_render_messages(_replay_message_events(events), trained_role))
        for key, events in parts
    )


def _replay_message_events(events: Iterable[tuple]) -> Iterator[tuple[str, str]]:
    for _, message_events in groupby(events, _event_field_getter("turn", "message_id")):
        role, fragments, is_deleted = "", [], False
        for (*_, kind, event_role, text), _ in groupby(message_events):
            role = event_role or role
            if kind == DELTA:
                fragments.append(text)
            else:
                fragments, is_deleted = [text], kind == DELETE
        if not is_deleted:
            yield role, "".join(fragments)


def _render_messages(
    messages: Iterable[tuple[str, str]], trained_role: str
) -> tuple[str, list[tuple[int, int]]]:
    turns, loss_spans, offset = [], [], 0
    for role, text in messages:
        header = TURN_START + escape(role).replace("\n", "\\n") + "\n"
        body = escape(text)
        if role == trained_role:
            loss_spans.append((offset + len(header), offset + len(header) + len(body)))
        turns.append(header + body + TURN_END)
        offset += len(turns[-1])
    return "".join(turns), loss_spans


def _digest_conversations(batches: Batches) -> Iterator[Columns]:
    conversations = groupby(
        _iter_rows(batches, "conv_id", "text", "loss_spans"), itemgetter(0)
    )
    return _batch_rows(
        (conv_id, *_digest_conversation(parts)) for conv_id, parts in conversations
    )


def _digest_conversation(parts: Iterable[tuple]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, formatted, loss_spans in parts:
        formatted_chars += len(formatted)
        for role, text in parse_turns(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in loss_spans:
            span_text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(span_text.encode())
            loss_chars += len(span_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _iter_rows(batches: Batches, *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(_column_to_list(batch[name]) for name in names))


def _column_to_list(column: pa.Array) -> list:
    """Convert an Arrow column to a list, via NumPy where safe.

    NumPy is many times faster than Arrow here, but would cast an integer column containing nulls to floats.
    """
    is_numpy_safe = pa.types.is_string(column.type) or (
        pa.types.is_integer(column.type) and not column.null_count
    )
    return numbers(column).tolist() if is_numpy_safe else column.to_pylist()


def _batch_rows(rows: Iterable[tuple]) -> Iterator[Columns]:
    for _, indexed_rows in groupby(
        enumerate(rows), lambda pair: pair[0] // _ROWS_PER_BATCH
    ):
        yield transpose(row for _, row in indexed_rows)
