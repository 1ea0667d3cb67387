"""Format and parse topic payloads: ``"<input_ts> <seq>"`` for the input topic and JSON for the output topic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring_index,
    when,
)

from streamlens.functions.numbers import Operand, to_column
from streamlens.functions.parsing import parse_json

_MESSAGE_PATTERN = r"^[+-]?\d++ [+-]?\d++(?: |\z)"
_CREATION_TIME_PATTERN = r"^(?:[A-Za-z]{2})?([0-9]{1,18})\z"

# Fast path: jobs write flat JSON objects of integers with no whitespace. Matching that format with a regex is
# several times cheaper than invoking the JSON parser, which is only needed as a fallback for other payloads.
_UNSIGNED_INT_PATTERN = r"(?!0\d)\d{1,18}+"
_COMPACT_MESSAGE_PATTERN = rf'^\{{"inputTS":{_UNSIGNED_INT_PATTERN},"data":-?{_UNSIGNED_INT_PATTERN},"key":-?{_UNSIGNED_INT_PATTERN}\}}\z'
_COMPACT_AUCTION_RESULT_PATTERN = (
    rf'^\{{"inputTS":"ms\d{{1,18}}+"(?:,"[a-z]++":-?{_UNSIGNED_INT_PATTERN})*+\}}\z'
)


def format_input(input_ts: Operand, seq: Operand) -> Column:
    """Build the payload that a producer writes to the input topic."""
    return concat_ws(" ", to_column(input_ts), to_column(seq))


def parse_input(payload: Column) -> Column:
    """Parse a payload's two leading integers, delimited by single spaces, into a struct of ``input_ts`` and ``seq``.

    The struct is null if the payload is malformed, and a field is null if it overflows 64 bits.
    """
    fields = {
        "input_ts": substring_index(payload, " ", 1),
        "seq": substring_index(substring_index(payload, " ", 2), " ", -1),
    }
    return when(payload.rlike(_MESSAGE_PATTERN), _to_long_struct(fields))


def format_output(input_ts: Operand, seq: Operand, key: Operand) -> Column:
    """The payload that a job writes to the output topic: ``{"inputTS":1,"data":2,"key":3}``."""
    parts = (
        lit('{"inputTS":'),
        input_ts,
        lit(',"data":'),
        seq,
        lit(',"key":'),
        key,
        lit("}"),
    )
    return concat(*(to_column(part).cast("string") for part in parts))


def creation_time(payload: Column) -> Column:
    """Extract ``inputTS`` from an output payload; null unless it is a number or string of up to 18 digits.

    Auction workloads prefix the digits with a two-letter unit.
    """
    auction_ts = substring_index(substring_index(payload, ':"ms', -1), '"', 1)
    raw_ts = parse_json(payload, "struct<inputTS: string>")["inputTS"]
    parsed_ts = get(regexp_extract_all(raw_ts, lit(_CREATION_TIME_PATTERN)), 0)
    return (
        when(
            payload.rlike(_COMPACT_MESSAGE_PATTERN), _extract_compact_field(payload, 1)
        )
        .when(payload.rlike(_COMPACT_AUCTION_RESULT_PATTERN), auction_ts)
        .otherwise(parsed_ts)
        .cast("long")
    )


def parse_output(payload: Column) -> Column:
    """Parse an output payload into a struct of the ``input_ts`` and ``seq`` that identify its source message.

    Each field is null unless the payload is a JSON object that contains it as a 64-bit integer.
    """
    compact_fields = {
        "input_ts": _extract_compact_field(payload, 1),
        "seq": _extract_compact_field(payload, 2),
    }
    parsed = parse_json(payload, "struct<inputTS: long, data: long>").cast(
        "struct<input_ts: long, seq: long>"
    )
    # Skip JSON parsing for other workloads' results, which have no "data" field, even in Unicode-escaped form.
    may_have_data_field = payload.contains('"data"') | payload.contains("\\u")
    return when(
        payload.rlike(_COMPACT_MESSAGE_PATTERN), _to_long_struct(compact_fields)
    ).when(may_have_data_field, parsed)


def parse_output_key(payload: Column) -> Column:
    """Extract ``key`` from a payload produced by ``format_output``."""
    return regexp_extract(payload, r'"key":(-?[0-9]+)\}\z', 1).try_cast("long")


def _extract_compact_field(payload: Column, position: int) -> Column:
    return substring_index(substring_index(payload, ",", position), ":", -1)


def _to_long_struct(fields: dict[str, Column]) -> Column:
    return struct(
        *(value.try_cast("long").alias(name) for name, value in fields.items())
    )
