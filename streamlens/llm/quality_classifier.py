"""Document quality classifier based on multiple-instance learning from document-level labels.

Each document is a bag of passages, and each passage has word-shape and repetition features. Gated attention pools
the passage encodings, and the pooled encoding is scored. Scoring requires no shuffle.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from streamlens.llm.arrays import (
    build_byte_class_table,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    splitmix64,
    split_words,
)
from streamlens.llm.attention import AttentionModel
from streamlens.llm.batches import Columns, map_batches, numbers
from streamlens.llm.tables import save, select_texts
from streamlens.llm.training import sample_by_id
from streamlens.llm.words import STOP_WORDS

PASSAGE_WORDS = 64

_LOWER, _UPPER, _DIGIT, _PAUSE, _SHOUT, _OTHER = range(6)
_BYTE_CLASSES = build_byte_class_table(
    {
        string.ascii_lowercase.encode() + bytes(range(128, 256)): _LOWER,
        string.ascii_uppercase.encode(): _UPPER,
        string.digits.encode(): _DIGIT,
        b".,;:": _PAUSE,
        b"!?": _SHOUT,
    },
    _OTHER,
)
_N_FEATURES = 17


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 8000,
    max_passages: int = 250_000,
    seed: int = 0,
) -> AttentionModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``), where 1 is good and 0 is bad.

    Samples up to ``max_documents`` labelled documents, adding whole documents in seeded order while their total
    passage count stays within ``max_passages``. Null ids and labels are ignored, and conflicting labels resolve to
    the lower value. With no labels, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = sample_by_id(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        max_documents,
        seed,
    )
    schema = "doc_id long, quality int, n_passages long, features array<float>"
    bags = save(
        map_batches(
            select_texts(docs).join(sampled_labels, "doc_id"),
            _extract_bag_features,
            schema,
        )
    )

    sample_window = Window.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
    bag_sizes = (
        bags.groupBy("doc_id")
        .agg(F.sum("n_passages").alias("size"))
        .filter(col("size") <= max_passages)
    )
    within_budget = bag_sizes.withColumn(
        "total", F.sum("size").over(sample_window)
    ).filter(col("total") <= max_passages)
    sample = (
        bags.join(broadcast(within_budget), "doc_id", "left_semi")
        .withColumn("tie", xxhash64("features"))
        .toArrow()
    )
    sample = sample.sort_by([("doc_id", "ascending"), ("tie", "ascending")])
    features = (
        numbers(pc.list_flatten(sample["features"]))
        .reshape(-1, _N_FEATURES)
        .astype(float)
    )
    return AttentionModel.fit(
        features, numbers(sample["n_passages"]), numbers(sample["quality"]), seed
    )


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Return a ``score`` from 0 to 1 and per-passage ``attention`` weights for each (``doc_id``, ``text``) row.

    The score depends only on the text, which is never truncated. A null or empty text counts as one empty passage.
    Duplicate rows and rows with a null id are scored like any other.
    """
    schema = "doc_id long, score double, attention array<float>"
    return map_batches(select_texts(docs), partial(_score, model=model), schema)


def filter_by_quality_score(
    docs: DataFrame, model: AttentionModel, threshold: float
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``threshold`` under ``score_quality``, preserving all columns."""

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        return batch.filter(
            model.apply(*extract_passage_features(batch["text"].fill_null(""))).score
            >= threshold
        ).columns

    return map_batches(docs, filter_batch, docs.schema.toNullable().toDDL())


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words.
    """
    vocabulary, word_ids, n_words = split_words(texts)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    text_ids = lengths_to_segment_ids(n_passages)
    starts = (
        lengths_to_offsets(n_words)[text_ids]
        + concat_ranges(0, n_passages) * n_words[text_ids] // n_passages[text_ids]
    )
    lengths = np.diff(starts, append=len(word_ids))

    features = np.zeros((len(starts), _N_FEATURES), np.float32)
    if len(word_ids):
        word_features = [
            *_word_shape_features(vocabulary)[:, word_ids],
            *_repetition_features(
                word_ids,
                lengths_to_segment_ids(n_words),
                lengths_to_segment_ids(lengths),
            ),
        ]
        non_empty = lengths > 0
        for column, values in enumerate(word_features):
            features[non_empty, column] = (
                np.add.reduceat(values, starts[non_empty], dtype=np.float32)
                / lengths[non_empty]
            )
    features[:, -2], features[:, -1] = np.log1p(lengths), np.log1p(n_words[text_ids])
    return features, n_passages


def _word_shape_features(vocabulary: pa.Array) -> np.ndarray:
    """Return a matrix with one row per word-shape feature and one column per word."""
    data, offsets = flatten_bytes(vocabulary)
    lengths = np.diff(offsets)
    classes = _BYTE_CLASSES[data]
    flat_indices = classes.astype(np.int64) * len(lengths) + lengths_to_segment_ids(
        lengths
    )
    class_ratios = np.bincount(
        flat_indices, minlength=(_OTHER + 1) * len(lengths)
    ).reshape(-1, len(lengths)) / lengths.clip(1)
    features = [
        *class_ratios,
        np.log1p(lengths),
        lengths <= 3,
        class_ratios[_LOWER] + class_ratios[_UPPER] == 0,
        classes.take(offsets[:-1], mode="clip") == _UPPER,
        classes.take(offsets[1:] - 1, mode="clip") == _PAUSE,
        numbers(
            pc.is_in(pc.ascii_lower(vocabulary), pa.array(STOP_WORDS, vocabulary.type))
        ),
    ]
    return np.array(features, np.float32)


def _repetition_features(
    word_ids: np.ndarray, text_ids: np.ndarray, passage_ids: np.ndarray
) -> list[np.ndarray]:
    """Return three flags per word: equals the previous word, repeats in its passage, ends a trigram repeated in its text."""
    is_text_start = run_start_mask(text_ids)
    lag1_ids = np.where(is_text_start, -1, np.roll(word_ids, 1)).astype(np.int64)
    lag2_ids = np.where(is_text_start, -1, np.roll(lag1_ids, 1))
    trigram_hashes = splitmix64((text_ids << 32) + word_ids) + (
        (lag1_ids << 32) + lag2_ids
    ).astype(np.uint64)
    return [
        word_ids == lag1_ids,
        _is_duplicated((passage_ids << 32) + word_ids),
        _is_duplicated(trigram_hashes),
    ]


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    group_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.bincount(group_ids)[group_ids] > 1


def _extract_bag_features(batch: pa.RecordBatch) -> Columns:
    features, n_passages = extract_passage_features(batch["text"])
    bags = pa.LargeListArray.from_arrays(
        lengths_to_offsets(n_passages) * _N_FEATURES, features.ravel()
    )
    return batch["doc_id"], batch["quality"], n_passages, bags


def _score(batch: pa.RecordBatch, model: AttentionModel) -> Columns:
    features, n_passages = extract_passage_features(batch["text"])
    prediction = model.apply(features, n_passages)
    attention = pa.LargeListArray.from_arrays(
        lengths_to_offsets(n_passages), prediction.attention.astype(np.float32)
    )
    return batch["doc_id"], prediction.score, attention
