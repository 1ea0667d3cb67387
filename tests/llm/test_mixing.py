"""Test token budgets against hand-computed values, and sampling against a pure Python reference."""

from collections import defaultdict
from itertools import count
from random import Random

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from streamlens.llm.mixing import MixtureConfig, allocate_leaf_budgets, mix_sources
from tests.llm.corpora import with_conflicting_columns
from tests.support import create_df, rows

DOCUMENTS_SCHEMA = "doc_id long, lang string, source string, text string"
LEAVES = [
    ("a", "en", "s1", 10),
    ("a", "en", "s2", 100),
    ("a", "fr", "s1", 300),
    ("b", "en", "s3", 10**15),
]


@pytest.mark.parametrize(
    ("recipe", "expected"),
    [
        pytest.param(
            MixtureConfig(total_tokens=80), [10, 10, 20, 40], id="no shortage"
        ),
        pytest.param(
            MixtureConfig(total_tokens=400),
            [10, 90, 100, 200],
            id="a sibling makes up for it",
        ),
        pytest.param(
            MixtureConfig(total_tokens=800),
            [10, 100, 290, 400],
            id="then the other language",
        ),
        pytest.param(
            MixtureConfig(total_tokens=10**14),
            [10, 100, 300, 10**14 - 410],
            id="then the other domain",
        ),
        pytest.param(
            MixtureConfig(share=9, max_epochs=2),
            [20, 200, 600, 2 * 10**15],
            id="everything runs out",
        ),
        pytest.param(
            MixtureConfig(
                total_tokens=101, domain_weights={"a": 3}, source_weights={"s1": 0}
            ),
            [75, 26],
            id="weights",
        ),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, recipe, expected):
    leaves_df = create_df(
        spark, "domain string, lang string, source string, supply long", LEAVES
    )
    assert [
        budget for *_, budget in rows(allocate_leaf_budgets(leaves_df, recipe))
    ] == expected


def test_each_leaf_samples_in_seeded_epoch_order_until_budget_is_met(spark):
    rng = Random(9)
    values = [
        (n, "en", "hot" if n % 9 else "rare", "w " * rng.randint(1, 30))
        for n in range(3000)
    ]
    docs_df = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, values))
    sort_keys_df = docs_df.select(
        "doc_id",
        array(*(xxhash64(lit(3), lit(e).cast("long"), "doc_id") for e in range(4))),
    )
    sort_keys = dict(rows(sort_keys_df))
    expected = []
    by_source = defaultdict(dict)
    for doc_id, _, source, text in values:
        by_source[source][doc_id] = len(text.split())
    for token_counts in by_source.values():
        remaining = 12_000
        for epoch, doc_id in (
            (e, doc_id)
            for e in count()
            for doc_id in sorted(token_counts, key=lambda n: sort_keys[n][e])
        ):
            expected.append((doc_id, epoch, min(token_counts[doc_id], remaining)))
            if (remaining := remaining - token_counts[doc_id]) <= 0:
                break
    sampled_df = mix_sources(
        docs_df, MixtureConfig(total_tokens=24_000, max_epochs=4, seed=3)
    )
    assert rows(sampled_df, "doc_id", "epoch", "tokens_taken") == sorted(expected)


def test_handles_duplicates_nulls_and_blank_text(spark):
    values = [
        (1, None, None, "a b"),
        (1, None, None, "a b"),
        (None, "en", "s", "a " * 10**5),
    ]
    values += [(2, "en", "s", None), (3, "x", "y", " ")]
    sampled_df = mix_sources(
        create_df(spark, DOCUMENTS_SCHEMA, values), MixtureConfig({"s": "web"})
    )
    assert rows(sampled_df, "doc_id", "domain", "lang", "tokens_taken") == [
        *[(1, "other", "", 2)] * 2,
        (None, "web", "en", 10**5),
    ]


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert (
        rows(mix_sources(create_df(spark, DOCUMENTS_SCHEMA, []), MixtureConfig())) == []
    )
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(lang_weights={"en": -1})
