"""Helpers for running vectorised code on the executors over small Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamlens import storage

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 1 << 20

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition. It must yield columns that match ``schema``.

    Vectorised code needs many times the memory of its input, so the session's Arrow batch size limit is set to one
    megabyte unless already configured. A row that exceeds the limit gets its own batch.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_DEFAULT_BATCH_BYTES))
    _distribute_package(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            if columns and len(columns[0]):
                arrays = [
                    _to_arrow_array(column, field.type)
                    for column, field in zip(columns, arrow_schema, strict=True)
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like ``map_partitions``, but apply ``func`` to each batch independently."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like ``map_batches``, but all rows with the same integer ``key`` are contiguous within a single batch.

    The caller must bound the group size. Small groups share a batch to avoid the overhead of one call per group.
    """
    sorted_df = df.repartition(key).sortWithinPartitions(key)
    return map_partitions(
        sorted_df,
        lambda batches: map(func, _align_batches_to_groups(batches, key)),
        schema,
    )


def numbers(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column without nulls to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def transpose(rows: Iterable[tuple]) -> Columns:
    """Transpose row tuples into columns."""
    return tuple(zip(*rows))


def _align_batches_to_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = numbers(batch[key])
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def _to_arrow_array(
    column: pa.Array | np.ndarray | Sequence, data_type: pa.DataType
) -> pa.Array:
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without installing it.

    Skipped when running from a submitted archive, which Spark has already distributed.
    """
    package_dir = Path(storage.__file__).parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{storage.make_unique_path(spark, 'package')}.zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)
