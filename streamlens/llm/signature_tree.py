"""Set similarity join over weighted token sets, using signature trees and a dual-tree traversal.

A token's weight is the number of set elements it represents. A set's size may exceed its total token weight,
because elements unique to that set can be omitted. Each node stores the OR of its sets' token bitmaps and their
size range. A node pair is pruned when its shared bits cannot account for the overlap that its set sizes require.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np

from streamlens.llm.arrays import lengths_to_segment_ids

MAX_SETS_PER_LEAF = 32

_BITS_PER_TOKEN = 8
_MAX_SIGNATURE_BITS = 1 << 16
_TOKENS_PER_BATCH = 1 << 14


class TokenSets(NamedTuple):
    """Token sets in CSR layout: set ``i`` has ``sizes[i]`` elements and tokens ``offsets[i]:offsets[i + 1]``."""

    sizes: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray
    weights: np.ndarray


class Node:
    """A tree node covering the sets in ``[start, end)``. Pruning works best when adjacent sets are similar."""

    def __init__(self, sets: TokenSets, start: int, end: int, n_bits: int) -> None:
        self.first = start
        self.sizes = sets.sizes[start:end]
        self.smallest, self.largest = int(self.sizes.min()), int(self.sizes.max())
        token_slice = slice(sets.offsets[start], sets.offsets[end])
        self._tokens = sets.tokens[token_slice]
        self._weights = sets.weights[token_slice]
        self._lengths = np.diff(sets.offsets[start : end + 1])
        if end - start > MAX_SETS_PER_LEAF:
            mid = (start + end) // 2
            self.children = (
                Node(sets, start, mid, n_bits),
                Node(sets, mid, end, n_bits),
            )
            self.bitmap = self.children[0].bitmap | self.children[1].bitmap
        else:
            self.children = ()
            self.bitmap = np.zeros(n_bits, bool)
            self.bitmap[self._tokens % n_bits] = True

    @cached_property
    def contents(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The leaf's distinct tokens, their weights, and the set-by-token membership matrix."""
        tokens, first_indices, columns = np.unique(
            self._tokens, return_index=True, return_inverse=True
        )
        membership = np.zeros((len(self.sizes), len(tokens)), bool)
        membership[lengths_to_segment_ids(self._lengths), columns] = True
        return tokens, self._weights[first_indices].astype(np.float64), membership


def find_similar_pairs(
    left: TokenSets, right: TokenSets, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of set pairs with Jaccard similarity of at least ``percent``, once per pair if ``left is right``."""
    tokens, first_indices = np.unique(left.tokens, return_index=True)
    n_bits = min(_MAX_SIGNATURE_BITS, _BITS_PER_TOKEN * len(tokens) + 1)
    # Shared tokens map to bits set in both signatures, so the total weight of those bits is an upper bound on overlap.
    bit_weights = np.bincount(tokens % n_bits, left.weights[first_indices], n_bits)
    root = Node(left, 0, len(left.sizes), n_bits)
    stack = [
        (root, root if left is right else Node(right, 0, len(right.sizes), n_bits))
    ]
    while stack:
        left_node, right_node = stack.pop()
        if not _may_reach_threshold(left_node, right_node, bit_weights, percent):
            continue
        if not (left_node.children or right_node.children):
            yield _verify_candidates(left_node, right_node, percent)
        elif left_node is right_node:
            stack.extend(combinations_with_replacement(left_node.children, 2))
        else:
            stack.extend(
                product(
                    left_node.children or [left_node],
                    right_node.children or [right_node],
                )
            )


def _may_reach_threshold(
    left: Node, right: Node, bit_weights: np.ndarray, percent: int
) -> bool:
    max_overlap = min(
        int(bit_weights[left.bitmap & right.bitmap].sum()), left.largest, right.largest
    )
    return 100 * max_overlap >= percent * (
        max(left.smallest, max_overlap) + max(right.smallest, max_overlap) - max_overlap
    )


def _verify_candidates(
    left: Node, right: Node, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    (left_tokens, weights, left_membership), (right_tokens, _, right_membership) = (
        left.contents,
        right.contents,
    )
    _, left_columns, right_columns = np.intersect1d(
        left_tokens, right_tokens, assume_unique=True, return_indices=True
    )
    overlap = np.zeros((len(left.sizes), len(right.sizes)))
    for start in range(0, len(left_columns), _TOKENS_PER_BATCH):
        batch = slice(start, start + _TOKENS_PER_BATCH)
        overlap += (
            left_membership[:, left_columns[batch]] * weights[left_columns[batch]]
        ) @ right_membership[:, right_columns[batch]].T.astype(float)
    is_similar = 100 * overlap >= percent * (
        np.add.outer(left.sizes, right.sizes) - overlap
    )
    left_rows, right_rows = np.nonzero(
        np.triu(is_similar, 1) if left is right else is_similar
    )
    return left.first + left_rows, right.first + right_rows
