"""Parse raw text telemetry: log entries, offset commits and network counters."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    lit,
    regexp_extract,
    regexp_extract_all,
    substr,
    try_to_timestamp,
    unix_millis,
    when,
)

from streamlens.functions.parsing import regexp_extract_or_null

_LOG_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}"
)
_LOG_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss,SSSX"
_MESSAGE_SEPARATOR = " - "

# The second and tenth fields of an interface line are the bytes received and sent.
_BYTE_COUNTERS_PATTERN = r"^\S++\s++(\d{1,18})(?:\s++\S++){7}\s++(\d{1,18})(?!\S)"


def entry_time_ms(line: Column) -> Column:
    """Parse a log entry's leading UTC timestamp as epoch milliseconds; null for lines without one."""
    timestamp_text = concat(
        regexp_extract_or_null(line, _LOG_TIMESTAMP_PATTERN, 0), lit("Z")
    )
    return unix_millis(try_to_timestamp(timestamp_text, lit(_LOG_TIMESTAMP_FORMAT)))


def parse_log_level(line: Column) -> Column:
    """Extract the log level, which is the third whitespace-delimited field of an entry."""
    return regexp_extract_or_null(line, r"^\S+\s+\S+\s+(\S+)")


def entry_message(line: Column) -> Column:
    """Extract the message after the first ``" - "`` in a log entry; null if the separator is missing."""
    position = instr(line, _MESSAGE_SEPARATOR)
    return when(position > 0, substr(line, position + len(_MESSAGE_SEPARATOR)))


def split_commit_fields(line: Column) -> Column:
    """Split a commit dump line on whitespace, square brackets, commas and colons."""
    return regexp_extract_all(line, lit(r"[^\s\[\],:]+"), 0)


def parse_interface_counters(snapshot: Column, interface: str) -> dict[str, Column]:
    """Parse ``rx`` and ``tx`` from the interface's first line in a snapshot; both are null if either is malformed."""
    line = regexp_extract(
        snapshot, rf"(?dm)^[^\S\n]*(\Q{interface}\E:(?:[^\S\n].*)?)$", 1
    )
    return {
        name: regexp_extract_or_null(line, _BYTE_COUNTERS_PATTERN, group).cast("long")
        for name, group in (("rx", 1), ("tx", 2))
    }
