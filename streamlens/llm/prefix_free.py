"""Suffix array construction for repetitive text using prefix-free parsing (Boucher et al., 2019).

Windows with a small rolling hash are triggers. A phrase spans from one trigger to the end of the next, so the text
is represented as a dictionary of distinct phrases and a parse of phrase ids. No phrase suffix longer than a trigger
is a proper prefix of another. Text suffixes can therefore be ordered by their phrase suffixes, with ties broken by
the parse suffixes that follow. Only the dictionary and the parse are suffix-sorted.
"""

from typing import NamedTuple

import numpy as np

from streamlens.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    find_trigger_positions,
)


class PrefixFreeParse(NamedTuple):
    """A parsed text whose ``i``-th phrase is ``dictionary[parse[i]]`` and starts at ``starts[i]``."""

    dictionary: list[bytes]
    parse: np.ndarray
    starts: np.ndarray


def parse_text(text: bytes, width: int, spacing: int) -> PrefixFreeParse:
    """Split ``text`` into phrases at triggers of ``width`` bytes. Adjacent phrases overlap by one trigger."""
    starts = np.union1d(
        [0], find_trigger_positions(np.frombuffer(text, np.uint8), width, spacing)
    )
    ends = [*(starts[1:] + width).tolist(), len(text)]
    phrase_ids: dict[bytes, int] = {}
    parse = [
        phrase_ids.setdefault(text[start:end], len(phrase_ids))
        for start, end in zip(starts.tolist(), ends)
    ]
    return PrefixFreeParse(list(phrase_ids), np.array(parse), starts)


def suffix_array(
    text: bytes, depth: int | None = None, *, width: int = 4, spacing: int = 24
) -> np.ndarray:
    """Return the suffix array of ``text``. If ``depth`` is set, order is only guaranteed on the first ``depth`` bytes."""
    if not text:
        return np.empty(0, np.int64)
    dictionary, parse, starts = parse_text(text, width, spacing)
    lengths = np.fromiter(map(len, dictionary), np.int64, len(dictionary))
    dictionary_ranks = _rank_suffixes(
        np.frombuffer(b"".join(dictionary), np.uint8), lengths, depth or len(text)
    )
    phrase_starts = lengths_to_offsets(lengths)[parse]
    parse_ranks = _rank_suffixes(
        dictionary_ranks[phrase_starts], np.array([len(parse)]), depth or len(text)
    )

    strides = np.diff(starts, append=len(text))
    keys = dictionary_ranks[concat_ranges(phrase_starts, strides)] * (len(parse) + 1)
    keys += np.repeat(np.append(parse_ranks[1:], 0), strides)
    return np.argsort(keys)


def _rank_suffixes(symbols: np.ndarray, lengths: np.ndarray, depth: int) -> np.ndarray:
    """Return 1-based suffix ranks for concatenated strings of the given ``lengths``, comparing at least ``depth`` symbols.

    Uses prefix doubling, except that each pass packs as many ranks as fit into one integer.
    """
    remaining = (
        np.repeat(np.cumsum(lengths), lengths) - np.arange(len(symbols))
    ).astype(np.int32)
    ranks = symbols.astype(np.int64) + 1
    sorted_depth = 1
    depth = min(depth, int(lengths.max()))
    while True:
        bits = int(ranks.max()).bit_length()
        keys = ranks.copy()
        for shift in range(
            sorted_depth, min(sorted_depth * (63 // bits), depth), sorted_depth
        ):
            keys <<= bits
            keys[:-shift] |= ranks[shift:] * (remaining[:-shift] > shift)
        order = np.argsort(keys)
        ranks[order] = np.cumsum(run_start_mask(keys[order]))
        sorted_depth *= 63 // bits
        if sorted_depth >= depth or ranks[order[-1]] == len(ranks):
            return ranks
