"""Exact substring deduplication across documents, using suffix arrays built by prefix-free parsing.

A single suffix array over the whole corpus would be mostly wasted work and could not be built in parallel. Instead:

1. Each window of the repeat length gets an anchor: its minimizer, the half-length substring with the smallest hash.
   Equal windows have equal anchors, so a window whose anchor occurs in no other document cannot be a duplicate.
2. The remaining windows are merged into passages and grouped by their anchor's first occurrence (column ``home``).
   Each group thus contains a text and its copies, the highly repetitive input that prefix-free parsing is suited to.
3. The group's suffix array makes equal windows adjacent. All but those with the lowest ``doc_id`` are duplicates.
4. A group too large for one task is split into parts. Each part's first occurrences are then resolved per window.

Hashes are only used for partitioning. Every duplicate is confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    greatest,
    pmod,
    struct,
    xxhash64,
)

from streamlens.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
    runs,
    splitmix64,
)
from streamlens.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    map_partitions,
    numbers,
)
from streamlens.llm.packing import (
    Records,
    estimate_bucket_count,
    concat_records,
    shuffle_records,
    coalesce_records,
    take,
)
from streamlens.llm.prefix_free import suffix_array
from streamlens.llm.tables import left_join_on_doc_id, save, select_texts

# Long documents are split into pages of this many bytes, each starting a new group and a new passage.
_PAGE_SIZE = 1 << 14
_PASSAGES_PER_PART = 512
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 50, *, home_bytes: int = 1 << 19
) -> DataFrame:
    """Remove from (``doc_id``, ``text``) every substring of ``length`` bytes that also occurs under a lower id.

    Returns, for each row, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes. Texts are
    processed as UTF-8 bytes, so a span boundary may split a character. Substrings are matched against the original
    input and never cross documents. Each suffix array covers at most about ``home_bytes`` of a group.

    Null texts are treated as empty, and texts are never truncated. Rows with a null id keep their text and cause no
    removals. Rows sharing an id must be identical for exact results; otherwise each loses the union of their spans.
    """
    if length < 2:
        raise ValueError("a repeat has at least two bytes")
    texts = select_texts(docs).withColumn("text", col("text").cast("binary"))
    passages = _find_shared_passages(texts.dropna(), length)
    candidate_runs = _compare_within_groups(passages, length, home_bytes)
    resolved_runs = _resolve_pending_runs(
        candidate_runs.filter(col("text").isNotNull()), length
    )
    duplicate_runs = (
        candidate_runs.filter(col("text").isNull()).drop("text").union(resolved_runs)
    )
    runs_by_doc = save(
        duplicate_runs.groupBy("doc_id").agg(
            collect_list(struct("start", "n_windows")).alias("runs")
        )
    )
    schema = f"doc_id long, n_bytes long, spans {_SPANS_SCHEMA}, kept binary"
    return map_batches(
        left_join_on_doc_id(texts, runs_by_doc),
        partial(_remove_spans, length=length),
        schema,
    )


def _find_shared_passages(texts: DataFrame, length: int) -> DataFrame:
    """Return (``doc_id``, ``start``, ``home``, ``text``) passages covering every window whose anchor may be shared.

    Each task shuffles only its first occurrence of an anchor to that anchor's bucket, so frequent anchors do not skew
    the buckets. Later occurrences look up their group in a join that adaptive query execution can split.
    Which occurrence is first depends on input partitioning, so both sets are read from one materialised scan.
    """
    occurrence_schema = "anchor long, doc_id long, start int, n_windows int"
    collect_fn = partial(_collect_anchor_occurrences, length=length)
    occurrences = save(
        map_partitions(
            texts,
            collect_fn,
            f"{occurrence_schema}, is_first boolean, has_more boolean",
        )
    )
    first_occurrences = occurrences.filter("is_first").drop("is_first")
    later_occurrences = occurrences.filter("NOT is_first").drop("is_first", "has_more")
    n_buckets = estimate_bucket_count(occurrences, occurrences.count())

    def bucket_by_anchor(batches: Batches) -> Iterator[tuple[np.ndarray, Records]]:
        for records in coalesce_records(
            tuple(map(numbers, batch.columns)) for batch in batches
        ):
            yield (records[0] % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            ), records

    dtypes = ("int64", "int64", "int32", "int32", "bool")
    first_with_group = save(
        shuffle_records(
            first_occurrences,
            bucket_by_anchor,
            dtypes,
            _assign_anchor_groups,
            f"{occurrence_schema}, home long",
        )
    )
    later_with_group = later_occurrences.join(
        first_with_group.select("anchor", "home"), "anchor"
    )
    shared_runs = (
        first_with_group.unionByName(later_with_group)
        .drop("anchor")
        .repartition("doc_id")
    )
    runs_by_doc = shared_runs.groupBy("doc_id").agg(
        collect_list(struct("start", "n_windows", "home")).alias("runs")
    )
    extract_fn = partial(_extract_passages, length=length)
    return save(
        map_batches(
            texts.join(runs_by_doc, "doc_id"),
            extract_fn,
            "doc_id long, start int, home long, text binary",
        )
    )


def _collect_anchor_occurrences(batches: Batches, length: int) -> Iterator[Columns]:
    """Yield batches of anchor occurrences, flagging each anchor's first in the batch and whether it has more there."""
    for occurrences in coalesce_records(
        _compute_anchor_runs(batch, length) for batch in batches
    ):
        first_indices = _first_occurrence_indices(*occurrences[:3])
        is_first = first_indices == np.arange(len(first_indices))
        yield *occurrences, is_first, np.bincount(
            first_indices, minlength=len(first_indices)
        ) > 1


def _compute_anchor_runs(batch: pa.RecordBatch, length: int) -> Records:
    """Return runs of consecutive windows sharing an anchor, as (anchor hash, document id, start, window count)."""
    data, offsets = flatten_bytes(batch["text"])
    anchor_length = length // 2
    # The second hash only breaks ties in the first.
    min_hashes = rolling_hashes(data, anchor_length).astype(np.uint64) << np.uint64(16)
    min_hashes |= rolling_hashes(data[::-1], anchor_length)[::-1] >> np.uint32(16)
    n_covered = 1
    while n_covered <= length - anchor_length:
        step = min(n_covered, length - anchor_length + 1 - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step

    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(min_hashes)] = run_start_mask(min_hashes)
    is_boundary[offsets] = is_boundary[ends] = is_boundary[::_PAGE_SIZE] = True
    boundaries = np.flatnonzero(is_boundary)
    row_ids = lengths_to_segment_ids(np.diff(np.searchsorted(boundaries, offsets)))
    in_bounds = boundaries[:-1] < ends[row_ids]
    starts = boundaries[:-1][in_bounds]
    row_ids = row_ids[in_bounds]
    return (
        min_hashes[starts].view(np.int64),
        numbers(batch["doc_id"])[row_ids],
        starts - offsets[row_ids],
        np.diff(boundaries)[in_bounds],
    )


def _first_occurrence_indices(
    keys: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return, for each record, the index of the first record with the same key, ordered by document id and start."""
    order = np.argsort(keys)
    is_group_start = run_start_mask(keys[order])
    duplicate_indices = order[~(is_group_start & np.append(is_group_start[1:], True))]
    duplicate_indices = duplicate_indices[
        np.lexsort(
            (
                starts[duplicate_indices],
                doc_ids[duplicate_indices],
                keys[duplicate_indices],
            )
        )
    ]
    group_starts, sizes = runs(keys[duplicate_indices])
    first_indices = np.arange(len(keys))
    first_indices[duplicate_indices] = np.repeat(duplicate_indices[group_starts], sizes)
    return first_indices


def _assign_anchor_groups(packets: Iterator[Records]) -> Iterator[Columns]:
    """Assign groups to occurrences of repeated anchors. The join key ``anchor`` is set on one row, and only if needed."""
    anchors, doc_ids, starts, n_windows, has_more = concat_records(packets)
    first_indices = _first_occurrence_indices(anchors, doc_ids, starts)
    needs_join_key = np.bincount(first_indices, has_more, len(first_indices)) > 0
    is_shared = (
        needs_join_key | (np.bincount(first_indices, minlength=len(first_indices)) > 1)
    )[first_indices]
    origin_indices = first_indices[is_shared]
    group_ids = (
        splitmix64(doc_ids[origin_indices]).view(np.int64)
        + starts[origin_indices] // _PAGE_SIZE
    )
    yield pa.array(anchors[is_shared], mask=~needs_join_key[is_shared]), *take(
        (doc_ids, starts, n_windows), is_shared
    ), group_ids


def _extract_passages(batch: pa.RecordBatch, length: int) -> Columns:
    """Merge each document's adjacent runs from the same group into passages and extract their bytes."""
    row_ids, starts, n_windows, group_ids = _flatten_runs(batch)
    is_passage_start = run_start_mask(row_ids, group_ids, starts // _PAGE_SIZE)
    is_passage_start[1:] |= starts[1:] != (starts + n_windows)[:-1]
    sizes = np.add.reduceat(n_windows, np.flatnonzero(is_passage_start)) + length - 1
    data, offsets = flatten_bytes(batch["text"])
    passages = _slice_bytes(
        data, offsets[row_ids[is_passage_start]] + starts[is_passage_start], sizes
    )
    return (
        numbers(batch["doc_id"])[row_ids[is_passage_start]],
        starts[is_passage_start],
        group_ids[is_passage_start],
        passages,
    )


def _compare_within_groups(
    passages: DataFrame, length: int, home_bytes: int
) -> DataFrame:
    """Return (``doc_id``, ``start``, ``n_windows``, ``text``) runs. ``text`` is null for duplicates and set if pending."""
    n_parts = ceil(
        greatest(F.sum(F.length("text")) / home_bytes, count("*") / _PASSAGES_PER_PART)
    )
    group_stats = passages.groupBy("home").agg(
        n_parts.alias("parts"), (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    salted_key = xxhash64("home", pmod(xxhash64("doc_id", "start"), "parts"))
    salted_passages = passages.join(save(group_stats.filter("shared")), "home").select(
        salted_key.alias("part"),
        (col("parts") > 1).alias("is_split"),
        "doc_id",
        "start",
        "text",
    )
    compare_fn = partial(_compare_suffixes, length=length)
    return save(
        map_groups(
            salted_passages,
            "part",
            compare_fn,
            "doc_id long, start int, n_windows int, text binary",
        )
    )


def _compare_suffixes(batch: pa.RecordBatch, length: int) -> Columns:
    data, offsets = flatten_bytes(batch["text"])
    row_ids = lengths_to_segment_ids(np.diff(offsets))
    is_window = np.ones(len(data), bool)
    is_window[
        concat_ranges(offsets[1:] - length + 1, np.full(len(batch), length - 1))
    ] = False
    order = suffix_array(data.tobytes(), depth=length)
    order = order[is_window[order]]

    group_starts, sizes = runs(_windows(data, length)[order])
    doc_ids = numbers(batch["doc_id"])
    window_doc_ids = doc_ids[row_ids[order]]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[order] = window_doc_ids > np.repeat(
        np.minimum.reduceat(window_doc_ids, group_starts), sizes
    )
    is_pending = is_window & ~is_duplicate & numbers(batch["is_split"])[row_ids]

    starts, n_windows = runs(row_ids, is_duplicate, is_pending)
    starts, n_windows = take((starts, n_windows), (is_duplicate | is_pending)[starts])
    passage_ids = row_ids[starts]
    has_text = is_pending[starts]
    texts = _slice_bytes(data, starts[has_text], n_windows[has_text] + length - 1)
    starts_in_doc = numbers(batch["start"])[passage_ids] + starts - offsets[passage_ids]
    return (
        doc_ids[passage_ids],
        starts_in_doc,
        n_windows,
        texts.take(pa.array(np.cumsum(has_text) - 1, mask=~has_text)),
    )


def _resolve_pending_runs(pending_runs: DataFrame, length: int) -> DataFrame:
    """Return pending windows that occur under a lower id in another part of their group, shuffling by window content."""
    n_buckets = estimate_bucket_count(
        pending_runs, pending_runs.agg(F.sum("n_windows")).first()[0] or 0
    )

    def bucket_by_window(batches: Batches) -> Iterator[tuple[np.ndarray, Records]]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            doc_ids, starts, n_windows = (
                numbers(batch[name]) for name in ("doc_id", "start", "n_windows")
            )
            positions = concat_ranges(offsets[:-1], n_windows)
            records = (
                _windows(data, length)[positions],
                np.repeat(doc_ids, n_windows),
                concat_ranges(starts, n_windows),
            )
            yield splitmix64(rolling_hashes(data, length)[positions]) % np.uint64(
                n_buckets
            ), records

    def find_duplicates(packets: Iterator[Records]) -> Iterator[Columns]:
        earliest_records: list[Records] = []
        for chunk in coalesce_records(packets):
            _, doc_ids, starts = records = concat_records([*earliest_records, chunk])
            is_duplicate = doc_ids > doc_ids[_first_occurrence_indices(*records)]
            earliest_records = [take(records, ~is_duplicate)]
            yield doc_ids[is_duplicate], starts[is_duplicate], np.ones(
                is_duplicate.sum(), np.int32
            )

    return shuffle_records(
        pending_runs,
        bucket_by_window,
        (f"S{length}", "int64", "int32"),
        find_duplicates,
        "doc_id long, start int, n_windows int",
    )


def _remove_spans(batch: pa.RecordBatch, length: int) -> Columns:
    data, offsets = flatten_bytes(batch["text"])
    row_ids, starts, n_windows = _flatten_runs(batch)
    starts = offsets[row_ids] + starts
    max_ends = np.maximum.accumulate(
        np.minimum(starts + n_windows + length - 1, offsets[row_ids + 1])
    )
    row_ids, starts, max_ends = take(
        (row_ids, starts, max_ends), starts < offsets[row_ids + 1]
    )
    is_span_start = run_start_mask(row_ids)
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    row_ids = row_ids[is_span_start]
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]

    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_ids], ends - offsets[row_ids]], ["start", "end"]
    )
    span_offsets = np.searchsorted(row_ids, np.arange(len(offsets)))
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    kept_texts = _to_binary_array(
        kept_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    return (
        batch["doc_id"],
        np.diff(offsets),
        pa.LargeListArray.from_arrays(span_offsets, spans),
        kept_texts,
    )


def _flatten_runs(batch: pa.RecordBatch) -> Records:
    """Explode the ``runs`` column into row indices and struct fields, sorted by row and start."""
    row_ids = lengths_to_segment_ids(
        numbers(batch["runs"].value_lengths().fill_null(0))
    )
    fields = [numbers(field) for field in batch["runs"].flatten().flatten()]
    return take((row_ids, *fields), np.argsort((row_ids << 32) + fields[0]))


def _windows(data: np.ndarray, length: int) -> np.ndarray:
    """Return a zero-copy view of all sliding windows as fixed-width byte strings."""
    return np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))


def _slice_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return _to_binary_array(
        data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
