"""Helpers to build small input tables and to compare results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from streamlens.jobs.catalog import Job, equivalent_sql
from streamlens.operators.configs import PIPELINE_LAYOUT
from streamlens.operators.throughput import OUTPUT_TOPIC
from streamlens.sinks.tables import VersionedFolder
from streamlens.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
}


class Dataset:
    """A directory of initially empty input tables. Each ``add`` writes a new file, which streams read as new input."""

    def __init__(self, root: Path) -> None:
        self.path = str(root)
        self._root = root
        self._files = 0
        for name in SCHEMAS:
            (root / f"{name}.parquet").mkdir(parents=True)

    def add(self, name: str, rows: Iterable[Sequence]) -> None:
        """Append rows given in column order. Missing trailing values are null, and timestamps are epoch microseconds."""
        self._files += 1
        file = self._root / f"{name}.parquet" / f"part-{self._files:04}.parquet"
        pq.write_table(_to_arrow_table(SCHEMAS[name], rows), file)
        mtime = self._root.stat().st_mtime + self._files
        os.utime(file, (mtime, mtime))


def reference_rekey(key: int, keyspace: int = 1000, times: int = 1) -> int:
    """Apply the re-keying formula in pure Python, as a reference for the Spark implementation."""
    for _ in range(times):
        key = (103183 * key + 116803) % keyspace
    return key


def record(input_ts: int, seq: int = 0) -> str:
    """Build the JSON payload of an output record."""
    return f'{{"inputTS":{input_ts},"data":{seq},"key":0}}'


def polls(
    run_id: int, offset_deltas: Iterable[int], *, part_no: int = 0, step_ms: int = 1000
) -> list[tuple]:
    """Build offset polls for an output partition: a baseline at time 0, then one poll per offset delta."""
    offsets = accumulate(offset_deltas, initial=0)
    return [
        (run_id, OUTPUT_TOPIC, part_no, i * step_ms, offset)
        for i, offset in enumerate(offsets)
    ]


def config(**overrides: object) -> str:
    """A description of the configurable job, with the given fields changed from the usual ones."""
    defaults = "5000;100000;1;1;2;0;1000;100;0.0001;map;false;processing;0;200;1;single_kill;1;standby;true;false;8;5;1000"
    return ";".join(
        map(
            str,
            (
                dict(zip(PIPELINE_LAYOUT, defaults.split(";"), strict=True)) | overrides
            ).values(),
        )
    )


def create_df(
    spark: SparkSession, schema: str, values: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame with a flat schema."""
    return spark.createDataFrame(_to_arrow_table(schema, values))


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = (
                [str(file) for file in path.glob("*.parquet")]
                if path.is_dir()
                else [str(path)]
            )
            view = (
                connection.read_parquet(files)
                if files
                else connection.from_arrow(_to_arrow_table(SCHEMAS[name]))
            )
            view.create_view(name)
        return connection.sql(statement).to_arrow_table()


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    values = (
        arrow_table[name].to_pylist() for name in columns or arrow_table.column_names
    )
    return sorted(zip(*values), key=_sort_key)


def read_published(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read the latest version of a job's Parquet output."""
    output = VersionedFolder(spark, f"{out_dir}/{name}")
    return spark.read.parquet(output.path_of(output.versions()[-1]))


def read_all_versions(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read every row written to a job's keyed output, including superseded rows."""
    return spark.read.options(recursiveFileLookup=True, mergeSchema=True).parquet(
        f"{out_dir}/{name}"
    )


def read_report_lines(out_dir: str, *subdirs: str) -> list[list[str]]:
    """Read the single TSV file under ``subdirs`` in a job's first report version, splitting each line into fields."""
    (file,) = Path(out_dir, "report", "version=0", *subdirs).glob("part-*")
    return [line.split("\t") for line in file.read_text().splitlines()]


def count_started_threads(spark: SparkSession) -> int:
    """Return the number of threads the session's JVM has started so far. Hadoop starts one per subprocess."""
    return spark._jvm.java.lang.Thread().getId()


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter, populated on exit, of the rows ``read`` from files and ``shuffled`` within the block."""
    context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    row_counts = Counter()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield row_counts
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    # In a long-running session, skipped stages are quickly evicted from the status store.
    retained_stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    for stage in map(context.statusStore().lastStageAttempt, retained_stage_ids):
        row_counts.update(
            read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
        )


def assert_matches_sql(result_df: DataFrame, job: Job, data_dir: str | Path) -> int:
    """Assert that column names, types and rows match the job's equivalent SQL, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, equivalent_sql(job))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(rows(actual), rows(expected))
    return actual.num_rows


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row == expected_row or all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _to_arrow_table(schema: str, values: Iterable[Sequence] = ()) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in values], arrow_schema
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (2, 0) if value is None else (1, 0) if value != value else (0, value)
        for value in row
    )
