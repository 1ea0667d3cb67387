"""Shuffle large numbers of small records, packed into binary packets because per-row overhead would dominate."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streamlens.llm.arrays import runs
from streamlens.llm.batches import Batches, Columns, map_partitions
from streamlens.session import get_task_count

Records = tuple[np.ndarray, ...]

_RECORDS_PER_BATCH = 1 << 19


def estimate_bucket_count(df: DataFrame, n_records: int) -> int:
    """Return a bucket count high enough to keep every task busy and fit each bucket in memory."""
    return max(
        get_task_count(df.sparkSession), math.ceil(n_records / _RECORDS_PER_BATCH)
    )


def coalesce_records(chunks: Iterable[Records]) -> Iterator[Records]:
    """Coalesce small chunks of records into batches large enough to sort efficiently."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk[0])
        if n_buffered >= _RECORDS_PER_BATCH:
            yield concat_records(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield concat_records(buffer)


def concat_records(chunks: Iterable[Records]) -> Records:
    """Concatenate ``chunks`` field by field."""
    return tuple(map(np.concatenate, zip(*chunks)))


def take(records: Records, indexer: np.ndarray) -> Records:
    """Select records by integer index or boolean mask."""
    return tuple(field[indexer] for field in records)


def shuffle_records(
    df: DataFrame,
    map_fn: Callable[[Batches], Iterable[tuple[np.ndarray, Records]]],
    dtypes: tuple[str, ...],
    reduce_fn: Callable[[Iterator[Records]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Shuffle the (bucket ids, records) pairs from ``map_fn`` and apply ``reduce_fn`` to each bucket's packets.

    Records are stored as one NumPy array per field, typed by ``dtypes``. ``reduce_fn`` must yield ``schema``.
    """

    def pack(batches: Batches) -> Iterator[Columns]:
        for bucket_ids, records in map_fn(batches):
            order = np.argsort(bucket_ids, kind="stable")
            starts, _ = runs(bucket_ids[order])
            indices_by_bucket = np.split(order, starts[1:])
            yield bucket_ids[order[starts]], [
                _serialise(take(records, indices), dtypes)
                for indices in indices_by_bucket
            ]

    def unpack(batches: Batches) -> Iterator[Columns]:
        packets = (
            row
            for batch in batches
            for row in zip(batch["bucket"].to_pylist(), batch["packet"])
        )
        for _, bucket_rows in groupby(packets, lambda row: row[0]):
            yield from reduce_fn(
                _deserialise(packet, dtypes) for _, packet in bucket_rows
            )

    packed_df = map_partitions(df, pack, "bucket int, packet binary")
    shuffled_df = packed_df.repartitionById(
        get_task_count(df.sparkSession), "bucket"
    ).sortWithinPartitions("bucket")
    return map_partitions(shuffled_df, unpack, schema)


def _serialise(records: Records, dtypes: tuple[str, ...]) -> bytes:
    """Serialise each field as byte planes (all first bytes, then all second bytes, ...) for better shuffle compression."""
    fields = (field.astype(dtype) for field, dtype in zip(records, dtypes, strict=True))
    return b"".join(
        field.view(np.uint8).reshape(-1, field.itemsize).T.tobytes() for field in fields
    )


def _deserialise(packet: pa.BinaryScalar, dtypes: tuple[str, ...]) -> Records:
    field_ends = np.cumsum([np.dtype(dtype).itemsize for dtype in dtypes])
    planes = np.split(
        np.frombuffer(packet.as_buffer(), np.uint8).reshape(field_ends[-1], -1),
        field_ends[:-1],
    )
    return tuple(
        np.frombuffer(plane.T.tobytes(), dtype) for plane, dtype in zip(planes, dtypes)
    )
