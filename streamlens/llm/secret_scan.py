"""Detect and redact credentials with three regex patterns and a conditional random field (CRF) for what they miss.

The CRF assigns each token a BIO tag (begin, inside or outside a secret). It needs no labelled data: it is trained on
a corpus sample labelled by the regex patterns and augmented with synthetic secrets. Scanning requires no shuffle.
"""

import re
from collections.abc import Iterator
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_start_mask,
)
from streamlens.llm.batches import Columns, map_batches, numbers
from streamlens.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf
from streamlens.llm.secret_examples import (
    generate_hard_negative,
    generate_synthetic_secret,
)
from streamlens.llm.secret_features import (
    N_FEATURES,
    N_TEMPLATES,
    extract_token_features,
)
from streamlens.llm.tables import select_texts
from streamlens.llm.training import sample_by_id

Span = tuple[str, int, int]

# Maps each span kind to a regex that captures the secret in group 1, and the minimum secret length.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
TAGGED = "tagged"
PLACEHOLDER = "[REDACTED]"

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_WINDOW_TOKENS, _WINDOWS_PER_TEXT = 20, 6
_N_BUILT_IN_TEXTS = 300
_BUILT_IN_PROSE = (
    "Before the first start, open the settings and fill in what your administrator sent you. Nothing else is needed "
    "(for now).\nDie Einstellungen stehen im Handbuch; les paramètres sont décrits à la page 12. Thank you, and enjoy!"
)


def fit_secret_tagger(
    docs: DataFrame, *, max_documents: int = 1500, seed: int = 0
) -> Crf:
    """Train the tagger on at most ``max_documents`` (``doc_id``, ``text``) rows, sampling six short windows from each.

    Built-in text is always included, so a tiny or empty corpus still produces a usable tagger.
    """
    texts = select_texts(docs)
    sample = texts.join(
        sample_by_id(texts.select("doc_id"), max_documents, seed), "doc_id", "left_semi"
    )
    deduplicated = sample.groupBy("doc_id").agg(F.min("text").alias("text"))

    def build_examples(batch: pa.RecordBatch) -> Columns:
        windows = _sample_training_windows(
            batch["text"].to_pylist(), batch["doc_id"].to_pylist(), seed
        )
        return batch["doc_id"], [doc_windows.tobytes() for doc_windows in windows]

    example_rows = sorted(
        map_batches(
            deduplicated, build_examples, "doc_id long, windows binary"
        ).collect()
    )
    built_in_windows = _sample_training_windows(
        [_BUILT_IN_PROSE] * _N_BUILT_IN_TEXTS, list(range(-_N_BUILT_IN_TEXTS, 0)), seed
    )
    windows = np.concatenate(
        [
            *(np.frombuffer(row.windows, np.int16) for row in example_rows),
            *built_in_windows,
        ],
        axis=None,
    )
    windows = windows.reshape(-1, _WINDOW_TOKENS, N_TEMPLATES + 1)
    return Crf.fit(windows[..., :-1], windows[..., -1], N_FEATURES, seed)


def find_secrets(
    docs: DataFrame, tagger: Crf, *, whole_matches: bool = False
) -> DataFrame:
    """Return secret ``spans`` (``kind``, ``start``, ``end``) per (``doc_id``, ``text``) row, sorted by start, then kind.

    Offsets are in code points, and the end is exclusive. Each of ``PATTERNS`` contributes its leftmost non-overlapping
    matches that meet the minimum length. The tagger adds spans of kind ``tagged`` unless regex matches cover them.
    Texts are scanned in full; null or empty texts have no spans. Duplicate rows and null IDs are passed through.

    An assignment's span covers only its value. With ``whole_matches`` it starts at the keyword, such as ``password``.
    """

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], find_secret_spans(
            batch["text"], tagger, whole_matches=whole_matches
        )

    return map_batches(
        select_texts(docs), scan_batch, f"doc_id long, spans {_SPANS_SCHEMA}"
    )


def redact_secrets(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Replace each ``find_secrets`` span in ``text`` with ``PLACEHOLDER``, preserving all other columns.

    Overlapping spans are merged into one placeholder. Null texts stay null.
    """
    return map_batches(
        docs, partial(_redact_batch, tagger=tagger), docs.schema.toNullable().toDDL()
    )


def find_secret_spans(
    texts: pa.Array, tagger: Crf, *, whole_matches: bool = False
) -> list[list[Span]]:
    """Return the secret spans of each text, sorted by start offset."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (pattern, _) in PATTERNS.items():
        for row in np.flatnonzero(numbers(pc.match_substring_regex(texts, pattern))):
            spans[row] += _find_pattern_spans(
                texts[row].as_py(), kind, whole=whole_matches
            )
    for row, tagged_spans in _find_tagged_spans(texts, tagger):
        is_matched = np.zeros(tagged_spans[-1][1], bool)
        for _, start, end in spans[row]:
            is_matched[start:end] = True
        spans[row] += [
            (TAGGED, start, end)
            for start, end in tagged_spans
            if not is_matched[start:end].all()
        ]
    return [sorted(text_spans, key=lambda span: span[1]) for text_spans in spans]


def _find_pattern_spans(text: str, kind: str, *, whole: bool = False) -> list[Span]:
    pattern, min_length = PATTERNS[kind]
    matches = re.finditer(pattern, text, re.ASCII)
    return [
        (kind, *match.span(0 if whole else 1))
        for match in matches
        if len(match[1]) >= min_length
    ]


def _find_tagged_spans(
    texts: pa.Array, tagger: Crf
) -> Iterator[tuple[int, list[list[int]]]]:
    """Yield the row index and ``[start, end]`` code point offsets for each text with tagged spans."""
    tokens = extract_token_features(texts)
    tags = tagger.tag(tokens.templates, tokens.per_text)
    text_ids = lengths_to_segment_ids(tokens.per_text)
    is_continuation = (
        (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE) & ~run_start_mask(text_ids)
    )
    is_span_start = (tags != OUTSIDE) & ~is_continuation
    is_span_end = (tags != OUTSIDE) & ~np.roll(is_continuation, -1)
    rows, first_indices = np.unique(text_ids[is_span_start], return_index=True)
    for row, byte_spans in zip(
        rows,
        np.split(
            np.column_stack([tokens.starts[is_span_start], tokens.ends[is_span_end]]),
            first_indices[1:],
        ),
    ):
        yield row, _byte_to_code_point_offsets(texts[row].as_buffer())[
            byte_spans
        ].tolist()


def _byte_to_code_point_offsets(utf8: bytes | pa.Buffer) -> np.ndarray:
    return lengths_to_offsets(np.frombuffer(utf8, np.uint8) & 0xC0 != 0x80)


def _redact_batch(batch: pa.RecordBatch, tagger: Crf) -> Columns:
    texts = batch["text"].to_pylist()
    for row, spans in enumerate(find_secret_spans(batch["text"].fill_null(""), tagger)):
        parts, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                parts += [texts[row][cursor:start], PLACEHOLDER]
            cursor = max(cursor, end)
        if spans:
            texts[row] = "".join(parts) + texts[row][cursor:]
    return [
        texts if name == "text" else column
        for name, column in zip(batch.column_names, batch.columns)
    ]


def _sample_training_windows(
    texts: list[str], doc_ids: list[int], seed: int
) -> Iterator[np.ndarray]:
    """Yield a ``[window, token, template]`` array per text, with the BIO tag appended along the last axis.

    Windows are sampled around the synthetic secrets, the hard negative, one regex match and the longest non-secret
    token. The remaining windows are placed at random.
    """
    rngs = [Random(f"{seed} {doc_id}") for doc_id in doc_ids]
    augmented = [_inject_synthetic_secrets(text, rng) for text, rng in zip(texts, rngs)]
    tokens = extract_token_features(
        pa.array([text for text, _, _ in augmented], pa.large_string())
    )
    features = np.column_stack(tokens.templates)
    token_offsets = lengths_to_offsets(tokens.per_text)
    for (text, secret_spans, negative_start), rng, token_start, token_end in zip(
        augmented, rngs, token_offsets, token_offsets[1:]
    ):
        starts, ends = (
            _byte_to_code_point_offsets(text.encode())[
                byte_offsets[token_start:token_end]
            ]
            for byte_offsets in (tokens.starts, tokens.ends)
        )
        pattern_spans = [
            (start, end)
            for kind in PATTERNS
            for _, start, end in _find_pattern_spans(text, kind)
        ]
        tags = np.full(len(starts), OUTSIDE)
        for start, end in sorted(
            secret_spans + pattern_spans, key=lambda span: span[1] - span[0]
        ):
            span_tokens = slice(
                np.searchsorted(ends, start, "right"), np.searchsorted(starts, end)
            )
            tags[span_tokens] = INSIDE
            tags[span_tokens.start] = BEGIN

        anchor_offsets = [
            *(start for start, _ in secret_spans),
            negative_start,
            *(start for start, _ in pattern_spans[:1]),
        ]
        anchor_tokens = [
            *np.searchsorted(starts, anchor_offsets),
            np.argmax((ends - starts) * (tags == OUTSIDE)),
        ]
        anchor_tokens += [
            rng.randrange(len(tags))
            for _ in range(_WINDOWS_PER_TEXT - len(anchor_tokens))
        ]
        window_starts = np.clip(
            np.array(anchor_tokens) - _WINDOW_TOKENS // 3, 0, len(tags) - _WINDOW_TOKENS
        )
        token_indices = np.add.outer(window_starts, np.arange(_WINDOW_TOKENS))
        yield np.dstack(
            [features[token_start + token_indices], tags[token_indices]]
        ).astype(np.int16)


def _inject_synthetic_secrets(
    text: str, rng: Random
) -> tuple[str, list[tuple[int, int]], int]:
    """Insert two synthetic secrets and a hard negative between words; return (text, secret spans, negative start)."""
    if len(text.encode().split()) < _WINDOW_TOKENS:
        text = f"{text} {_BUILT_IN_PROSE}"
    words = text.split(" ")
    split_points = [
        0,
        *sorted(rng.randrange(len(words) + 1) for _ in range(3)),
        len(words),
    ]
    parts = [
        " ".join(words[start:end]) for start, end in zip(split_points, split_points[1:])
    ]
    augmented = f"{parts[0]} {generate_hard_negative(rng)} {parts[1]}"
    secret_spans = []
    for part in parts[2:]:
        prefix, secret, suffix = generate_synthetic_secret(rng)
        augmented += f" {prefix}"
        secret_spans.append((len(augmented), len(augmented) + len(secret)))
        augmented += f"{secret}{suffix} {part}"
    return augmented, secret_spans, len(parts[0])
