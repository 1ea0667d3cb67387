"""Parse run configs: semicolon-delimited strings in one of three layouts, identified by field count."""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    get,
    isnotnull,
    lit,
    split,
    substring_index,
    try_multiply,
    try_subtract,
    when,
)

from streamlens.functions.parsing import (
    parse_decimal,
    parse_digits,
    parse_integer,
    parse_seconds_as_ms,
)
from streamlens.operators.rows import with_columns_evaluated_once

Layout = dict[str, Callable[[Column], Column]]
"""Ordered mapping of config field names to parsers, each of which returns null for invalid input."""


def _parse_text(field: Column) -> Column:
    return field


def _parse_boolean(field: Column) -> Column:
    return when(field.isin("true", "false"), field == "true")


def _parse_one_based_stage(field: Column) -> Column:
    return try_subtract(parse_integer(field), lit(1))


_COMMON_LAYOUT_PREFIX: Layout = {
    "checkpoint_ms": parse_integer,
    "state_bytes": parse_integer,
    "parallelism": parse_integer,
    "stages": parse_integer,
}

PIPELINE_LAYOUT: Layout = _COMMON_LAYOUT_PREFIX | {
    "kill_stage": _parse_one_based_stage,
    "sleep_loops": parse_integer,
    "window_ms": parse_integer,
    "slide_ms": parse_integer,
    "access_share": parse_decimal,
    "operator_name": _parse_text,
    "transactional": _parse_boolean,
    "clock": _parse_text,
    "tracking_ms": parse_integer,
    "watermark_ms": parse_integer,
    "sharing_depth": parse_integer,
    "kill_type": _parse_text,
    "attempts": parse_integer,
    "system_name": _parse_text,
    "shuffle": _parse_boolean,
    "graph_only": _parse_boolean,
    "rate": parse_integer,
    "timer_ms": parse_integer,
    "keys_per_part": parse_integer,
}

AUCTION_LAYOUT: Layout = dict.fromkeys(
    ("query_no", "parallelism", "kill_stage", "rate", "attempts"), parse_integer
)

LEGACY_LAYOUT: Layout = _COMMON_LAYOUT_PREFIX | {
    "kill_stage": parse_integer,
    "sleep_loops": parse_integer,
    "window_ms": parse_seconds_as_ms,
    "slide_ms": parse_seconds_as_ms,
    "access_on": _parse_boolean,
    "fragment_bytes": parse_integer,
    "job_name": _parse_text,
    "kill_type": _parse_text,
    "attempts": parse_integer,
    "measure_latency": _parse_boolean,
}


def parse_run_configs(runs: DataFrame) -> DataFrame:
    """Parse each run's ``config`` into typed columns, keeping the raw string and adding a ``valid`` flag."""
    split_configs = _split_config_fields(runs.select("run_id", "config"))
    layouts = (PIPELINE_LAYOUT, AUCTION_LAYOUT, LEGACY_LAYOUT)
    has_known_layout = (
        col("n_fields").isin([len(layout) for layout in layouts]).eqNullSafe(True)
    )
    result = split_configs.filter(~has_known_layout).select(
        "run_id", "config", "n_fields", lit(False).alias("valid")
    )
    for layout in layouts:
        is_valid = reduce(and_, (isnotnull(name) for name in layout)).alias("valid")
        parsed = _parse_fields(split_configs, layout, list(layout)).select(
            "run_id", "config", "n_fields", is_valid, *layout
        )
        result = result.unionByName(parsed, allowMissingColumns=True)
    return result


def parse_pipeline_settings(runs: DataFrame, *field_names: str) -> DataFrame:
    """Return the runs of the configurable pipeline with the given fields parsed. Invalid values become null."""
    return _parse_fields(
        _split_config_fields(runs), PIPELINE_LAYOUT, list(field_names)
    ).select(*runs.columns, *field_names)


def parse_auction_kill_targets(runs: DataFrame) -> DataFrame:
    """Return each auction run's ``query_no`` and kill target, the first ``subtask`` of ``stage_no``.

    Runs without a valid query or stage number are dropped.
    """
    digits_layout = dict.fromkeys(AUCTION_LAYOUT, lambda field: parse_digits(field, 9))
    parsed = _parse_fields(
        _split_config_fields(runs), digits_layout, ["query_no", "kill_stage"]
    )
    target_cols = col("kill_stage").alias("stage_no"), lit(0).alias("subtask")
    return parsed.select("run_id", "query_no", *target_cols).dropna()


def all_positive(*field_names: str) -> Column:
    """Return whether all the given settings are non-null and greater than zero."""
    return reduce(and_, (col(name) > 0 for name in field_names)).eqNullSafe(True)


def keyspace() -> Column:
    """Return a run's total number of keys, or null on 64-bit overflow."""
    return try_multiply("parallelism", "keys_per_part")


def clear_config_field(config: Column, field_name: str) -> Column:
    """Blank one field of a pipeline config, so that runs differing only in that field can be matched."""
    index = list(PIPELINE_LAYOUT).index(field_name)
    prefix = substring_index(config, ";", index)
    suffix = substring_index(config, ";", index + 1 - len(PIPELINE_LAYOUT))
    return concat(
        prefix, lit(";" * ((index > 0) + (index < len(PIPELINE_LAYOUT) - 1))), suffix
    )


def _split_config_fields(runs: DataFrame) -> DataFrame:
    return runs.withColumn("_fields", split("config", ";")).withColumn(
        "n_fields", array_size("_fields")
    )


def _parse_fields(
    split_configs: DataFrame, layout: Layout, field_names: list[str]
) -> DataFrame:
    field_indices = {name: index for index, name in enumerate(layout)}
    fields = {
        name: layout[name](get("_fields", field_indices[name])) for name in field_names
    }
    return with_columns_evaluated_once(
        split_configs.filter(col("n_fields") == len(layout)), **fields
    )
