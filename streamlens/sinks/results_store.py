"""A plain-text results store with one self-contained directory per run::

    run_id=7/table=config/    tab-separated, with a header
    run_id=7/table=offsets/   tab-separated, with a header
    run_id=7/table=kills/     space-separated, no header

Storing a run again replaces only that run's directory. The library never deletes data, so the previous directory is
moved to ``<store>.replaced``, next to the store.
"""

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    least,
    lit,
    pmod,
    replace,
    sequence,
    split,
    substring_index,
    try_url_decode,
    when,
)

from streamlens import storage
from streamlens.functions.numbers import ceil_div
from streamlens.operators.joins import null_safe_join
from streamlens.operators.rows import create_empty_df
from streamlens.session import driver_side_listing, get_task_count
from streamlens.sinks.text_files import write_lines

_NULL_MARKER = r"\N"
_EMPTY_MARKER = r"\E"
_PARTITION_COLUMNS = ("run_id", "table")


@dataclass(frozen=True)
class _Layout:
    """The schema and delimited text format of a table. ``time`` names the column that its lines are sorted by."""

    types: dict[str, str]
    time: str
    separator: str = "\t"
    headed: bool = True

    def header(self) -> str:
        return self.separator.join(self.types)

    def encode(self) -> Column:
        fields = (
            (
                _escape(col(name), self.separator)
                if dtype == "string"
                else col(name).cast("string")
            )
            for name, dtype in self.types.items()
        )
        return concat_ws(
            self.separator, *(coalesce(field, lit(_NULL_MARKER)) for field in fields)
        )

    def decode(self, line: Column) -> list[Column]:
        fields = split(line, self.separator)
        return [
            (
                _unescape(get(fields, index))
                if dtype == "string"
                else get(fields, index).try_cast(dtype)
            ).alias(name)
            for index, (name, dtype) in enumerate(self.types.items())
        ]


_LAYOUTS = {
    "config": _Layout(
        {
            "experiment_id": "long",
            "attempt": "int",
            "start_ms": "long",
            "config": "string",
        },
        "start_ms",
    ),
    "offsets": _Layout(
        {"topic": "string", "part_no": "int", "time_ms": "long", "high_offset": "long"},
        "time_ms",
    ),
    "kills": _Layout(
        {"host": "string", "stage_no": "int", "subtask": "int", "kill_ms": "long"},
        "kill_ms",
        " ",
        headed=False,
    ),
}


def store_runs(
    root: str,
    runs: DataFrame,
    kills: DataFrame,
    polls: DataFrame,
    lines_per_file: int = 2_000_000,
) -> None:
    """Write ``runs`` to the store with their kills and offset polls. Rows that belong to other runs are ignored."""
    num_tasks = get_task_count(runs.sparkSession)
    tables = {"config": runs, "offsets": polls, "kills": kills}
    staging_dir = f"{root}.staging-{uuid.uuid4().hex}"
    serialised_tables = (
        _serialise_table(name, df, runs, num_tasks, lines_per_file)
        for name, df in tables.items()
    )
    partitioned = reduce(DataFrame.unionByName, serialised_tables).repartitionById(
        num_tasks, "writer_no"
    )
    write_lines(
        partitioned.sortWithinPartitions(*_PARTITION_COLUMNS, "time", "line"),
        _PARTITION_COLUMNS,
        staging_dir,
    )
    _commit_staged_runs(runs.sparkSession, staging_dir, root)


def load_runs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Load the typed ``config``, ``offsets`` and ``kills`` tables for all runs under ``root``.

    The run ID and table name are parsed from each file's path. This avoids partition discovery, which runs on
    the driver and scales superlinearly with the number of directories.
    """
    raw_lines = create_empty_df(spark, "path string, line string")
    if storage.exists(spark, root):
        with driver_side_listing(spark):
            text_df = spark.read.schema("line string").text(
                root, recursiveFileLookup=True
            )
        raw_lines = text_df.select(col("_metadata.file_path").alias("path"), "line")
    line = col("line")

    def get_partition_value(key: str) -> Column:
        return substring_index(substring_index("path", f"/{key}=", -1), "/", 1)

    def parse_table(name: str, layout: _Layout) -> DataFrame:
        # Without coalesce, Spark launches a task for every 32 files, however small they are.
        lines = raw_lines.filter(
            (get_partition_value("table") == name) & (line != layout.header())
        ).coalesce(get_task_count(spark))
        return lines.select(
            get_partition_value("run_id").try_cast("long").alias("run_id"),
            *layout.decode(line),
        )

    return {name: parse_table(name, layout) for name, layout in _LAYOUTS.items()}


def summarise_stored_runs(tables: dict[str, DataFrame]) -> DataFrame:
    """Summarise each run from ``load_runs``: its config, kill and poll counts, last kill time and offset checksum."""
    kills = (
        tables["kills"]
        .groupBy("run_id")
        .agg(count("*").alias("kills"), F.max("kill_ms").alias("last_kill_ms"))
    )
    offset_sum = F.sum("high_offset").alias("offset_sum")
    polls = (
        tables["offsets"].groupBy("run_id").agg(count("*").alias("polls"), offset_sum)
    )
    return (
        tables["config"]
        .join(kills, "run_id", "left")
        .join(polls, "run_id", "left")
        .fillna(0, ["kills", "polls"])
        .select(
            "run_id",
            "experiment_id",
            "attempt",
            "config",
            "kills",
            "polls",
            "last_kill_ms",
            "offset_sum",
        )
    )


def _commit_staged_runs(spark: SparkSession, staging_dir: str, root: str) -> None:
    """Move each staged run directory into the store. If interrupted, storing the runs again completes the commit."""
    if not storage.exists(spark, root):
        storage.rename(spark, staging_dir, root)
        return
    existing_names = set(storage.list_names(spark, root))
    backup_dir = f"{root}.replaced/{uuid.uuid4().hex}"
    storage.make_folder(spark, backup_dir)
    for name in [
        name
        for name in storage.list_names(spark, staging_dir)
        if name.startswith("run_id=")
    ]:
        if name in existing_names:
            storage.rename(spark, f"{root}/{name}", f"{backup_dir}/{name}")
        storage.rename(spark, f"{staging_dir}/{name}", f"{root}/{name}")


def _serialise_table(
    name: str, df: DataFrame, runs: DataFrame, num_tasks: int, lines_per_file: int
) -> DataFrame:
    """Serialise a table to text lines and assign each line to a writer task.

    Large runs are split across several writers, each with its own copy of the header.
    """
    layout = _LAYOUTS[name]
    num_files = (
        least(ceil_div(count("*"), lines_per_file), lit(num_tasks))
        .cast("int")
        .alias("files")
    )
    file_counts = storage.materialise(
        null_safe_join(
            df.groupBy("run_id").agg(num_files), runs.select("run_id"), ["run_id"]
        )
    )

    def build_routing_columns(file_no: Column) -> list[Column]:
        writer_no = (pmod(F.hash("run_id"), lit(num_tasks)) + file_no) % num_tasks
        return [col("run_id"), lit(name).alias("table"), writer_no.alias("writer_no")]

    encoded = null_safe_join(df, file_counts, ["run_id"]).withColumn(
        "line", layout.encode()
    )
    lines = encoded.select(
        *build_routing_columns(pmod(F.hash("line"), "files")),
        col(layout.time).alias("time"),
        "line",
    )
    if not layout.headed:
        return lines
    output_files = file_counts.withColumn(
        "file_no", explode(sequence(lit(0), col("files") - 1))
    )
    headers = output_files.select(
        *build_routing_columns(col("file_no")), lit(layout.header()).alias("line")
    )
    return lines.unionByName(headers, allowMissingColumns=True)


def _escape(text: Column, separator: str) -> Column:
    """Percent-encode line breaks, the separator and other special characters so that any string round-trips."""
    escaped = text
    for character in ("%", "+", "\\", "\n", "\r", "\ufeff", separator):
        escape_sequence = "".join(f"%{byte:02X}" for byte in character.encode())
        escaped = replace(escaped, lit(character), lit(escape_sequence))
    return when(text == "", _EMPTY_MARKER).otherwise(escaped)


def _unescape(field: Column) -> Column:
    return when(field == _EMPTY_MARKER, "").when(
        field != _NULL_MARKER, try_url_decode(field)
    )
