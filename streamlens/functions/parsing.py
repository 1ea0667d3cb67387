"""Strict text parsers that return null unless the input exactly matches the expected format.

Text is always validated with a regex before casting, because casts alone are too permissive and failed casts are slow.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    nullif,
    regexp_extract,
    rpad,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group of ``pattern`` from ``text``; null if there is no match or the group is empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def parse_digits(text: Column, max_digits: int = 18) -> Column:
    """Parse a string of ASCII digits as an ``int`` if ``max_digits`` is at most 9, otherwise as a ``long``."""
    return when(
        text.rlike(rf"^[0-9]{{1,{max_digits}}}\z"),
        text.cast("long" if max_digits > 9 else "int"),
    )


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional minus sign."""
    return when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``-12.5`` as a double. Scientific notation and ``NaN`` are rejected."""
    return when(text.rlike(r"^-?[0-9]+(?:\.[0-9]+)?\z"), text.cast("double"))


def parse_seconds_as_ms(text: Column) -> Column:
    """Parse decimal seconds as whole milliseconds, shifting the decimal point in the string to avoid precision loss."""
    pattern = r"^(-?[0-9]+)(?:\.([0-9]+))?\z"
    return concat(
        regexp_extract_or_null(text, pattern),
        rpad(regexp_extract(text, pattern, 2), 3, "0"),
    ).try_cast("long")


def parse_json(text: Column, schema: str) -> Column:
    """Parse ``text`` with the DDL ``schema``; null unless the entire string is a single valid JSON value.

    ``from_json`` stops after the first value and ignores trailing content. To reject that, the text is parsed both as
    an array element and as an object member: only trailing whitespace is valid in both contexts.
    """
    elements = from_json(
        concat(lit("["), text, lit("]")), f"array<{schema}>", _STRICT_JSON_OPTIONS
    )
    is_valid_member = json_object_keys(
        concat(lit('{"value":'), text, lit("}"))
    ).isNotNull()
    return when(is_valid_member, get(elements, 0))
