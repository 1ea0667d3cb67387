"""Test near-duplicate vector detection against a brute-force reference."""

import math

import numpy as np
import pytest

from streamlens.llm.embedding_dedup import find_similar_vectors, estimate_initial_passes
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns
from tests.support import rows


def table(spark, records):
    return with_conflicting_columns(
        spark.createDataFrame(records, "vec_id long, embedding array<float>, label int")
    )


def make_vectors_at_cosine(rng, vectors, cosine):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_finds_pairs_near_threshold_and_clusters_larger_than_window(spark):
    rng = np.random.default_rng(4)
    base_vectors = rng.standard_normal((400, 32))
    cluster = make_vectors_at_cosine(rng, np.tile(base_vectors[-1], (150, 1)), 0.965)
    near_threshold = [
        make_vectors_at_cosine(rng, base_vectors[:150], 0.931),
        make_vectors_at_cosine(rng, base_vectors[150:200], 0.929),
    ]
    vectors = (
        np.vstack([base_vectors, *near_threshold, cluster, base_vectors[[-2] * 40]])
        .astype(np.float32)
        .astype(float)
    )
    ids = rng.permutation(len(vectors))
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    expected = brute_force.find_cosine_components(ids, vectors, labels)

    actual = rows(
        find_similar_vectors(
            table(spark, zip(ids.tolist(), vectors.tolist(), labels.tolist())),
            window=24,
        )
    )
    assert all(
        n_links <= expected[vec_id][1] and is_kept == (root == vec_id)
        for vec_id, n_links, root, is_kept in actual
    )
    missed_ids = [
        vec_id
        for vec_id, n_links, root, _ in actual
        if (root, n_links) != expected[vec_id]
    ]
    assert (
        len(actual) == len(ids)
        and len(missed_ids) <= 6
        and all(expected[vec_id][1] == 1 for vec_id in missed_ids)
    )


def find_mismatched_ids(spark, vectors, window):
    vectors = vectors.astype(np.float32).astype(float)
    expected = brute_force.find_cosine_components(
        np.arange(len(vectors)), vectors, np.zeros(len(vectors), int)
    )
    vectors_df = table(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    actual = rows(find_similar_vectors(vectors_df, window=window))
    assert len(actual) == len(vectors)
    return [
        vec_id
        for vec_id, n_links, root, _ in actual
        if (root, n_links) != expected[vec_id]
    ]


def test_finds_pairs_among_vectors_with_common_direction(spark):
    rng = np.random.default_rng(5)
    correlated_vectors = make_vectors_at_cosine(rng, np.ones((1200, 64)), 0.9)
    vectors = np.vstack(
        [
            correlated_vectors,
            make_vectors_at_cosine(rng, correlated_vectors[:600], 0.931),
        ]
    )
    assert len(find_mismatched_ids(spark, vectors, window=48)) <= 2 * 600 * 0.005


def test_finds_vectors_matching_one_member_of_cluster_with_identical_keys(spark):
    rng = np.random.default_rng(6)
    centre = np.full(64, 1 / 8)
    cluster = make_vectors_at_cosine(rng, np.tile(centre, (400, 1)), math.cos(0.002))
    radial_directions = (cluster[:40] - math.cos(0.002) * centre) / math.sin(0.002)
    angle = math.acos(0.93) + 0.0018
    vectors = np.vstack(
        [cluster, math.cos(angle) * centre + math.sin(angle) * radial_directions]
    )
    assert len(find_mismatched_ids(spark, vectors, window=24)) == 0


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    records = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)] + [
        (n, [1.0, 0.0], None) for n in (12, 13)
    ]
    records += [
        (14, [1.0], 1),
        (20, [1.0, 0.0], 1),
        (20, [1.0, 0.0], 1),
        (21, [3e38, -0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    expected_valid = [
        (20, 1, 20, True),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (None, 0, None, True),
    ]
    assert (
        rows(find_similar_vectors(table(spark, records)))
        == [(n, 0, n, True) for n in range(15)] + expected_valid
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(find_similar_vectors(table(spark, []))) == []


def test_initial_passes_increase_with_vector_count():
    assert [
        estimate_initial_passes(n, 0.93, 512, 0.995) for n in (500, 5000, 5_000_000)
    ] == [1, 6, 29]
    with pytest.raises(ValueError, match="between 0 and 1"):
        estimate_initial_passes(10, 0.93, 512, 1)
