"""Tokenisation and feature extraction for the secret tagger: token shape, context words and file type.

A token is a run of alphanumerics, a run of joiners (separators common in keys), or a run of other punctuation.
Adjacent words and joiners form a compound token, such as ``sk-live-4fX9``, which has its own shape feature.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from streamlens.llm.arrays import (
    build_byte_class_table,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_start_mask,
)

_SPACE = 0
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_FOREIGN = 8
_JOINER = 16
_PUNCTUATION = 32
_WORDLIKE = _LOWER | _UPPER | _DIGIT | _FOREIGN
_BYTE_CLASSES = build_byte_class_table(
    {
        string.whitespace.encode(): _SPACE,
        string.ascii_lowercase.encode(): _LOWER,
        string.ascii_uppercase.encode(): _UPPER,
        string.digits.encode(): _DIGIT,
        bytes(range(128, 256)): _FOREIGN,
        b"+/_.-": _JOINER,
    },
    _PUNCTUATION,
)
_TOKEN_KINDS = np.where(_BYTE_CLASSES & _WORDLIKE, _WORDLIKE, _BYTE_CLASSES).astype(
    np.uint8
)

# Credential keywords and prefixes, followed by keywords that indicate a non-sensitive identifier.
_CUE_WORDS = (
    "access api apikey auth authorization basic bearer credential key login pass passphrase passwd password private "
    "pwd secret session signature token ghp glpat live pk sk xoxb "
    "build com commit http https id isbn order org ref uuid version www"
).split()
# A word's lookup key is its first eight bytes, with the ASCII lowercase bit set for case-insensitive matching.
_LOWERCASE_MASK = np.uint64(0x2020202020202020)
_CUE_KEYS = np.unique(np.array(_CUE_WORDS, "S8").view("<u8") | _LOWERCASE_MASK)
_PREFIX_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)

_LENGTH_BUCKETS = np.searchsorted([2, 4, 8, 12, 16, 24, 36], np.arange(37), "right")
_CLASS_TRANSITION_BUCKETS = np.searchsorted([2, 4, 8], np.arange(9), "right")
_N_WORD_SHAPES = 16 * 8 * 4
_PADDING_SHAPE_ID = 2 * (_N_WORD_SHAPES + 128)
_SHAPE_OFFSETS = (0, -1, -2, 1, 2)
_CUE_OFFSETS = (0, -1, -2, -3)
_TEMPLATE_SIZES = [
    *[_PADDING_SHAPE_ID + 1]
    * len(_SHAPE_OFFSETS),  # shapes of the token and its neighbours
    *[len(_CUE_KEYS) + 1] * len(_CUE_OFFSETS),  # cue words at and before the token
    4
    * _N_WORD_SHAPES,  # compound token shape, crossed with the token's position in the compound
    16 * 16,  # file type bucket, crossed with the token's character classes
]

N_FEATURES = sum(_TEMPLATE_SIZES)
N_TEMPLATES = len(_TEMPLATE_SIZES)


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts. ``starts`` and ``ends`` are byte offsets relative to each text."""

    per_text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    templates: list[np.ndarray]


def extract_token_features(texts: pa.Array) -> Tokens:
    """Tokenise each text in full and assign every token one feature ID per template."""
    data, offsets = flatten_bytes(texts)
    byte_classes = _BYTE_CLASSES.take(data)
    byte_kinds = _TOKEN_KINDS.take(data)
    is_boundary = np.append(run_start_mask(byte_kinds), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_kinds[boundaries[:-1]] != _SPACE
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]
    token_counts = np.diff(np.searchsorted(starts, offsets))
    if not len(starts):
        return Tokens(token_counts, starts, ends, [starts] * N_TEMPLATES)

    text_ids = lengths_to_segment_ids(token_counts)
    token_kinds = byte_kinds[starts]
    transition_counts = np.cumsum(run_start_mask(byte_classes), dtype=np.int32)
    class_masks = (
        np.bitwise_or.reduceat(byte_classes, starts).astype(np.int64) & _WORDLIKE
    )
    is_adjacent = ~run_start_mask(text_ids) & (starts == np.roll(ends, 1))
    symbol_shapes = data[starts] + np.int64(_N_WORD_SHAPES)
    shapes = (
        2
        * np.where(
            token_kinds == _WORDLIKE,
            _token_shape_ids(class_masks, starts, ends, transition_counts),
            symbol_shapes,
        )
        + is_adjacent
    )

    is_compound_start = (
        ~is_adjacent
        | (token_kinds == _PUNCTUATION)
        | np.roll(token_kinds == _PUNCTUATION, 1)
    )
    is_compound_end = np.roll(is_compound_start, -1)
    compound_shapes = _token_shape_ids(
        np.bitwise_or.reduceat(class_masks, np.flatnonzero(is_compound_start)),
        starts[is_compound_start],
        ends[is_compound_end],
        transition_counts,
    )

    cue_ids = _lookup_cue_ids(data, starts, ends)
    templates = [
        *(
            _shift_within_text(shapes, text_ids, offset, _PADDING_SHAPE_ID)
            for offset in _SHAPE_OFFSETS
        ),
        *(_shift_within_text(cue_ids, text_ids, offset, 0) for offset in _CUE_OFFSETS),
        4 * compound_shapes[np.cumsum(is_compound_start) - 1]
        + 2 * is_compound_start
        + is_compound_end,
        16 * _file_type_buckets(token_counts, token_kinds == _PUNCTUATION)[text_ids]
        + class_masks,
    ]
    feature_ids = [
        base_id + features
        for base_id, features in zip(lengths_to_offsets(_TEMPLATE_SIZES), templates)
    ]
    return Tokens(
        token_counts, starts - offsets[text_ids], ends - offsets[text_ids], feature_ids
    )


def _token_shape_ids(
    class_masks: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    transition_counts: np.ndarray,
) -> np.ndarray:
    """Encode each token's character classes, length bucket and class transition bucket as a shape ID."""
    length_buckets = _LENGTH_BUCKETS.take(ends - starts, mode="clip")
    return (class_masks * 8 + length_buckets) * 4 + _CLASS_TRANSITION_BUCKETS.take(
        transition_counts[ends - 1] - transition_counts[starts], mode="clip"
    )


def _lookup_cue_ids(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    byte_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    keys = (
        byte_windows[starts] & _PREFIX_MASKS.take(ends - starts, mode="clip")
        | _LOWERCASE_MASK
    )
    cue_indices = np.searchsorted(_CUE_KEYS, keys)
    return np.where(
        _CUE_KEYS.take(cue_indices, mode="clip") == keys, cue_indices + 1, 0
    )


def _file_type_buckets(
    token_counts: np.ndarray, is_punctuation: np.ndarray
) -> np.ndarray:
    """Bucket texts 4 x 4 by token count and punctuation ratio, which is high in code and config files."""
    punctuation_ratio = np.diff(
        lengths_to_offsets(is_punctuation)[lengths_to_offsets(token_counts)]
    ) / token_counts.clip(1)
    return 4 * np.searchsorted([30, 300, 3000], token_counts) + np.searchsorted(
        [0.1, 0.2, 0.35], punctuation_ratio
    )


def _shift_within_text(
    values: np.ndarray, text_ids: np.ndarray, offset: int, fill_value: int
) -> np.ndarray:
    if offset == 0:
        return values
    target, source = (
        (slice(None, -offset), slice(offset, None))
        if offset > 0
        else (slice(-offset, None), slice(offset))
    )
    shifted = np.full(len(values), fill_value)
    shifted[target] = np.where(
        text_ids[target] == text_ids[source], values[source], fill_value
    )
    return shifted
