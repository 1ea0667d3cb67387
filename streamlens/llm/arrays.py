"""Vectorised NumPy helpers for batches of text: byte buffers, word splitting, hashing and run-length encoding."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BASE = 0x9E3779B1


class EncodedWords(NamedTuple):
    """The dictionary-encoded words of several texts, concatenated in order."""

    vocabulary: pa.Array
    codes: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and encode each word as an index into a per-batch vocabulary."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    word_counts = np.diff(
        lengths_to_offsets(is_word)[
            lengths_to_offsets(tokens.value_lengths().to_numpy())
        ]
    )
    return EncodedWords(encoded.dictionary, codes[is_word], word_counts)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_byte_class_table(classes: dict[bytes, int], default_class: int) -> np.ndarray:
    """Build a lookup table from byte value to class id. Unlisted bytes map to ``default_class``."""
    table = np.full(256, default_class, np.uint8)
    for members, class_id in classes.items():
        table[list(members)] = class_id
    return table


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the 32-bit Karp-Rabin hash of every window of ``width`` bytes. Only the high bits are well mixed."""
    if len(data) < width:
        return np.empty(0, np.uint32)
    symbols = data.astype(np.uint32) + np.uint32(1)
    hashes, span = symbols, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-span] * np.uint32(pow(_HASH_BASE, span, 1 << 32)) + hashes[span:]
        )
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint32(_HASH_BASE) + symbols[span:]
            span += 1
    return hashes * np.uint32(_HASH_BASE)


def find_trigger_positions(data: np.ndarray, width: int, spacing: int) -> np.ndarray:
    """Find content-defined boundaries: the starts of windows with a low rolling hash, about one in ``spacing``."""
    return np.flatnonzero(
        rolling_hashes(data, width) <= np.uint32(0xFFFFFFFF // spacing)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer on 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the rows that differ from the previous row in any column. The first row is always flagged."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))
