"""Test the similarity join, signature trees and connected components against brute-force references."""

from itertools import combinations, product
from random import Random

import numpy as np
import pytest

from streamlens.llm import jaccard_join, signature_tree
from streamlens.llm.arrays import lengths_to_offsets
from streamlens.llm.batches import map_partitions
from streamlens.llm.components import connected_components
from streamlens.llm.jaccard_join import jaccard_components
from streamlens.llm.queries import near_duplicate_groups
from streamlens.llm.signature_tree import TokenSets, find_similar_pairs
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    generate_prose,
    load_sample_texts,
    generate_dedup_corpus,
)
from tests.support import create_df, rows


def collect_by_id(df):
    return {doc_id: tuple(rest) for doc_id, *rest in rows(df)}


def weight(tokens):
    return sum(1 + token % 3 for token in tokens)


def make_token_sets(sets):
    tokens = np.array([token for token_set in sets for token in token_set])
    return TokenSets(
        np.array(list(map(weight, sets))),
        lengths_to_offsets(list(map(len, sets))),
        tokens,
        1 + tokens % 3,
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_sharding_a_group_preserves_all_links(spark, without_broadcasts, count_links):
    texts = generate_dedup_corpus()
    components_df = jaccard_components(
        documents(spark, texts.items()), shard_sets=4, count_links=count_links
    )
    assert collect_by_id(components_df) == {
        n: group[: 2 + count_links]
        for n, group in brute_force.find_jaccard_components(texts).items()
    }


def test_dense_cluster_avoids_all_pairs_tree_comparison(spark, monkeypatch):
    def spy_map_partitions(tree_pairs_df, *args):
        pair_counts.append(tree_pairs_df.count())
        return map_partitions(tree_pairs_df, *args)

    pair_counts = []
    text = generate_prose(Random(1), 100)
    monkeypatch.setattr(jaccard_join, "map_partitions", spy_map_partitions)
    components_df = jaccard_components(
        documents(spark, [(n, f"{text} {n}") for n in range(2000)]), shard_sets=20
    )
    assert set(rows(components_df, "component_id")) == {(0,)}
    assert sum(pair_counts) <= 2 * 100 + 1


def test_near_duplicate_groups_match_brute_force_on_sample_data(spark, sample_data):
    expected = {
        n: group[:2]
        for n, group in brute_force.find_jaccard_components(
            load_sample_texts(sample_data)
        ).items()
    }
    assert (
        collect_by_id(near_duplicate_groups(spark, str(sample_data / "sf0.001")))
        == expected
    )


def test_threshold_is_inclusive_and_duplicate_or_null_ids_are_handled(spark):
    def make_text(n_shingles, prefix="w"):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    boundary_docs = [
        (1, make_text(100)),
        (2, make_text(80)),
        (3, make_text(100, "x")),
        (4, make_text(79, "x")),
    ]
    edge_case_docs = [(2, make_text(80)), (1, "a second text"), (None, make_text(100))]
    assert rows(
        jaccard_components(
            documents(spark, boundary_docs + edge_case_docs), count_links=True
        )
    ) == [
        *[(1, 100, 1, 1)] * 2,
        *[(2, 80, 1, 1)] * 2,
        (3, 100, 3, 0),
        (4, 79, 4, 0),
        (None, 0, None, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(jaccard_components(documents(spark, []))) == []


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_find_similar_pairs_matches_brute_force(percent):
    rng = Random(percent)
    left, right = (
        [set(rng.sample(range(n // 20 * 6, n // 20 * 6 + 9), 7)) for n in range(150)]
        for _ in range(2)
    )

    def find_actual_pairs(left_sets, right_sets):
        return sorted(
            pair
            for columns in find_similar_pairs(left_sets, right_sets, percent)
            for pair in zip(*columns)
        )

    def find_expected_pairs(candidates):
        return [
            (i, j)
            for (i, a), (j, b) in candidates
            if 100 * weight(a & b) >= percent * weight(a | b)
        ]

    sets = make_token_sets(left)
    assert find_actual_pairs(sets, sets) == find_expected_pairs(
        combinations(enumerate(left), 2)
    )
    assert find_actual_pairs(sets, make_token_sets(right)) == find_expected_pairs(
        product(enumerate(left), enumerate(right))
    )


def test_leaves_without_common_tokens_are_never_compared():
    sets = make_token_sets(
        [
            {n // signature_tree.MAX_SETS_PER_LEAF}
            for n in range(16 * signature_tree.MAX_SETS_PER_LEAF)
        ]
    )
    assert len(list(find_similar_pairs(sets, sets, 80))) == 16


def test_connected_components_on_path_and_star_graphs(spark):
    path = Random(2).sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 430)),
        (7000, 7000),
    ]
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = rows(
        connected_components(create_df(spark, "node long, other long", edges))
    )
    assert actual == sorted(
        (node, root) for node, (root, _) in expected.items() if node != root
    )
