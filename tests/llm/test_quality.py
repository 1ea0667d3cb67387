"""Test the quality rules against a brute-force reference, and the classifier on held-out labels."""

import re
from random import Random

import numpy as np
import pytest

from streamlens.llm import attention
from streamlens.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from streamlens.llm.quality_rules import Rule, apply_rules
from streamlens.llm.queries import quality_scores, read_corpus_table, rule_verdicts
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    load_sample_texts,
)
from tests.support import create_df, rows

SIGNAL_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABELS_SCHEMA = "doc_id long, quality int"


def test_signals_match_brute_force(spark):
    rng = Random(6)
    fuzzed_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", " \n", "<é>\t", "a\r\n"], k=n))
        for n in range(150)
    ]
    docs = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *fuzzed_texts,
                "a " * 8,
                "a " * 9,
                generate_prose(rng, 30_000) * 2,
            ]
        ),
        (0, None),
        (None, "x"),
    ]
    expected = [
        (doc_id, *brute_force.compute_quality_signals(text)) for doc_id, text in docs
    ]
    assert sorted(
        rows(apply_rules(documents(spark, docs)), "doc_id", *SIGNAL_COLUMNS), key=repr
    ) == sorted(expected, key=repr)


def test_bounds_are_inclusive(spark):
    rules = [
        Rule("short", "n_words", least=2),
        Rule("symbols", "n_symbols", per="n_words", most=50),
    ]
    verdicts_df = apply_rules(
        documents(spark, enumerate(["a #", "# #", "#", None])), rules
    )
    assert rows(verdicts_df, "doc_id", "broken_rules", "kept") == [
        (0, [], True),
        (1, ["symbols"], False),
        (2, ["short", "symbols"], False),
        (3, ["short"], False),
    ]


def test_rules_run_in_a_single_pass_and_agree_with_labels(spark, sample_data, capsys):
    data_dir = str(sample_data / "sf0.001")
    verdicts_df = rule_verdicts(spark, data_dir)
    verdicts_df.explain()
    assert not re.search("Exchange|Python|Arrow|Generate", capsys.readouterr().out)

    signals = {
        doc_id: brute_force.compute_quality_signals(text)
        for doc_id, text in load_sample_texts(sample_data).items()
    }
    expected = {
        doc_id: n < 20 or 100 * repeated > 30 * n
        for doc_id, (n, *_, repeated) in signals.items()
    }
    assert dict(rows(verdicts_df, "doc_id", "base_failed")) == expected
    labeled_df = verdicts_df.filter("NOT base_failed").join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    assert (
        np.mean(
            [kept == quality for kept, quality in rows(labeled_df, "kept", "quality")]
        )
        > 0.97
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    instances = rng.normal(size=(9, 4))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])
    weights = attention.init_weights(4, rng)
    weights["output"] = rng.normal(size=weights["output"].shape)

    def compute_loss(params):
        return -np.log(
            np.abs(1 - labels - attention.forward(params, instances, sizes).score)
        ).mean()

    for name, gradient in attention.compute_gradient(
        weights, instances, sizes, labels
    ).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss(
            weights | {name: weights[name] + perturbation}
        ) - compute_loss(weights)
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_attention_identifies_the_low_quality_passage(spark):
    rng = Random(7)

    def make_text(is_good):
        return f"{generate_prose(rng, 448)} {generate_prose(rng, 64) if is_good else 'BUY$$$ NOW!!! ' * 32}"

    docs_df = documents(spark, [(n, make_text(n % 2)) for n in range(120)])
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [*((n, n % 2) for n in range(80)), (0, 1), (None, 1), (90, None), (999, 0)],
    )
    model = fit_quality_model(docs_df, labels_df)
    for doc_id, score, weights in rows(
        score_quality(docs_df.filter("doc_id >= 80"), model)
    ):
        assert round(score) == doc_id % 2 and sum(weights) == pytest.approx(1)
        assert doc_id % 2 or np.argmax(weights) == 7
    assert rows(filter_by_quality_score(docs_df, model, 0.3)) == rows(
        docs_df.filter("doc_id % 2 = 1")
    )
    refit_model = fit_quality_model(docs_df.repartition(5), labels_df)
    assert all(
        np.allclose(value, refit_model.weights[name])
        for name, value in model.weights.items()
    )

    edge_case_docs = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(rng, 50_000)]),
        (0, None),
        (None, "x"),
    ]
    scores = rows(score_quality(documents(spark, edge_case_docs), model), "score")
    assert len(scores) == len(edge_case_docs) and all(
        0 <= score <= 1 for (score,) in scores
    )


def test_classifier_accuracy_on_held_out_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    held_out_df = (
        quality_scores(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    assert (
        np.mean(
            [
                predicted == quality
                for predicted, quality in rows(held_out_df, "predicted", "quality")
            ]
        )
        > 0.96
    )


def test_handles_empty_documents_and_labels(spark):
    empty_df = documents(spark, [])
    model = fit_quality_model(empty_df, create_df(spark, LABELS_SCHEMA, []))
    assert rows(score_quality(empty_df, model)) == rows(apply_rules(empty_df)) == []
    assert rows(score_quality(documents(spark, [(1, None)]), model), "score") == [
        (0.5,)
    ]
