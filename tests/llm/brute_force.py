"""Brute-force reference implementations used to verify the operators."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations, groupby

import numpy as np

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each id to the smallest id in its connected component and its degree."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots: dict[int, int] = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return {node: (root, len(neighbours[node])) for node, root in roots.items()}


def find_jaccard_components(
    texts: dict[int, str | None], n_words: int = 5, percent: int = 80
) -> dict[int, tuple]:
    """Map each document id to its shingle count, component id and degree."""
    shingles = {}
    for doc_id, text in texts.items():
        tokens = words((text or "").translate(_ASCII_LOWER))
        shingles[doc_id] = {
            " ".join(tokens[i : i + n_words])
            for i in range(max(1, len(tokens) - n_words + 1))
        } - {""}
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingles.items(), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= percent * len(a | b)
    ]
    return {
        doc_id: (len(shingles[doc_id]), *component)
        for doc_id, component in find_connected_components(texts, edges).items()
    }


def find_cosine_components(
    ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray
) -> dict[int, tuple[int, int]]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    left, right = np.nonzero(
        np.triu(
            (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels), 1
        )
    )
    return find_connected_components(
        ids.tolist(), zip(ids[left].tolist(), ids[right].tolist())
    )


def remove_repeated_spans(
    texts: dict[int, str | None], length: int = 50
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Map each document id to its removed spans and remaining bytes."""
    seen: set[bytes] = set()
    results = {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[i : i + length] for i in range(len(data) - length + 1)]
        removed_mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                removed_mask[i : i + length] = b"\1" * length
        seen.update(windows)
        runs = [
            (is_removed, list(positions))
            for is_removed, positions in groupby(
                range(len(data)), removed_mask.__getitem__
            )
        ]
        spans = [
            (positions[0], positions[-1] + 1)
            for is_removed, positions in runs
            if is_removed
        ]
        results[doc_id] = (
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removed_mask) if not is_removed
            ),
        )
    return results


def compute_quality_signals(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def pattern_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
