"""Parse cluster probe responses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    element_at,
    get_json_object,
    lit,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from streamlens.functions.parsing import regexp_extract_or_null, parse_json

_NUMERIC_VALUE_PATTERN = (
    r'("value"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
)

_RATE_METRIC_PATTERN = r"^[^./]+/[0-9]{1,9}\z"
_LATENCY_METRIC_PATTERN = (
    r"^latency\.(?:source_id\.[^./]+\.)?(?:source_subtask_index\.[0-9]+\.)?"
    r"operator_id\.[^./]+\.operator_subtask_index\.[0-9]{1,9}\.latency_[^./]+\z"
)


def metric_reading(reply: Column) -> Column:
    """Extract the first ``value`` of a metric response, truncated; null unless it is a plain decimal, quoted or not."""
    # Quote numbers first to preserve their original text and avoid a floating-point conversion.
    value = get_json_object(
        regexp_replace(reply, _NUMERIC_VALUE_PATTERN, '$1"$2"'), "$[0].value"
    )
    integer_part = regexp_extract_or_null(
        value, r"^(-?[0-9]+)(?:\.[0-9]+)?\z"
    ).try_cast("long")
    return when(parse_json(reply, "array<string>").isNotNull(), integer_part)


def parse_latency_labels(metric_name: Column) -> dict[str, Column]:
    """Extract ``operator_id``, ``subtask`` and ``statistic`` from the end of a latency metric name."""
    parts = split(metric_name, r"\.")
    return {
        "operator_id": try_element_at(parts, lit(-4)),
        "subtask": try_element_at(parts, lit(-2)).try_cast("int"),
        "statistic": substr(element_at(parts, -1), lit(len("latency_") + 1)),
    }


def parse_metric_labels(kind: Column, metric_name: Column) -> Column:
    """Return a struct of ``source_id``, ``operator_id``, ``subtask`` and ``statistic``; null for an unknown format."""

    def build_labels(**fields: Column) -> Column:
        return struct(*(value.alias(name) for name, value in fields.items()))

    rate_labels = build_labels(
        source_id=lit(None),
        operator_id=substring_index(metric_name, "/", 1),
        subtask=substring_index(metric_name, "/", -1).try_cast("int"),
        statistic=lit("rate"),
    )
    latency_labels = build_labels(
        source_id=regexp_extract_or_null(metric_name, r"^latency\.source_id\.([^.]+)"),
        **parse_latency_labels(metric_name),
    )
    is_rate = (kind == "rate") & metric_name.rlike(_RATE_METRIC_PATTERN)
    is_latency = (kind == "latency") & metric_name.rlike(_LATENCY_METRIC_PATTERN)
    return when(is_rate, rate_labels).when(is_latency, latency_labels)


def parse_vertex_ids(reply: Column) -> Column:
    """Extract each stage's vertex id from a job response. Malformed entries become null, preserving positions."""
    return _extract_array_field(reply, "vertices", "id")


def task_hosts(reply: Column) -> Column:
    """Extract each subtask's host, without the port. Malformed entries become null, preserving positions."""
    return transform(
        _extract_array_field(reply, "taskmanagers", "host"),
        lambda host: substring_index(host, ":", 1),
    )


def parse_hosts(reply: Column) -> Column:
    """Return the trimmed, non-blank lines of a worker listing."""
    return regexp_extract_all(reply, lit(r"\S(?:[^\n]*\S)?"), 0)


def job_state(reply: Column) -> Column:
    """Extract the parenthesised state, such as ``RUNNING``, that ends a job listing line; null if there is none."""
    return regexp_extract_or_null(reply, r"\(([A-Z]+)\)(?:\n|\z)")


def parse_line_count(reply: Column) -> Column:
    """Parse the leading number of a line count response."""
    return regexp_extract_or_null(reply, r"^([0-9]+)").try_cast("decimal(38,0)")


def _extract_array_field(reply: Column, array_name: str, field: str) -> Column:
    """Extract a string field from each array entry, using variants so one type mismatch does not affect the rest."""

    def get_string_field(entry: Column) -> Column:
        value = try_variant_get(entry, f"$.{field}", "variant")
        return when(schema_of_variant(value) == "STRING", value.cast("string"))

    return transform(
        parse_json(reply, f"struct<{array_name}: array<variant>>")[array_name],
        get_string_field,
    )
