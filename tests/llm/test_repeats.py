"""Test suffix arrays and substring deduplication against brute-force references."""

import hashlib
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamlens.llm import repeats
from streamlens.llm.prefix_free import parse_text, suffix_array
from streamlens.llm.queries import repeat_removal
from streamlens.llm.repeats import remove_duplicate_substrings
from streamlens.llm.tables import save
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    generate_prose,
    load_sample_texts,
    generate_dedup_corpus,
)
from tests.support import rows

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"ab", b"\x00", b"\xff", b"abracadabra"]), max_size=80
).map(b"".join)


def collect_by_id(df):
    return {
        row.doc_id: ([tuple(span) for span in row.spans], bytes(row.kept))
        for row in df.collect()
    }


@settings(max_examples=300, deadline=None, database=None)
@given(REPETITIVE_BYTES, st.integers(1, 4), st.integers(1, 6), st.integers(1, 30))
def test_suffix_array_matches_naive_sort(text, width, spacing, depth):
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(text, width=width, spacing=spacing).tolist() == expected
    depth_limited = suffix_array(text, depth, width=width, spacing=spacing)
    assert [text[start : start + depth] for start in depth_limited] == [
        text[start : start + depth] for start in expected
    ]


def test_dictionary_stays_small_for_repeated_text():
    text = generate_prose(Random(3), 500).encode()
    assert sum(map(len, parse_text(text * 50, 4, 24).dictionary)) < 1.5 * len(text)


@pytest.mark.parametrize(
    ("length", "home_bytes"), [(50, 1 << 19), (50, 600), (9, 5000)]
)
def test_deduplication_matches_brute_force_across_partition_sizes(
    spark, without_broadcasts, length, home_bytes
):
    texts = generate_dedup_corpus()
    deduplicated_df = remove_duplicate_substrings(
        documents(spark, texts.items()), length, home_bytes=home_bytes
    )
    assert collect_by_id(deduplicated_df) == brute_force.remove_repeated_spans(
        texts, length
    )


def test_removes_only_substrings_seen_under_a_lower_doc_id(spark):
    passage = "".join(map(chr, range(48, 98)))
    docs = [
        (1, passage * 2),
        (1, passage * 2),
        (2, f"<{passage}>"),
        (3, passage[:49]),
        (None, passage),
        (2, ""),
    ]
    assert rows(
        remove_duplicate_substrings(documents(spark, docs)), "doc_id", "kept"
    ) == [
        *[(1, passage.encode() * 2)] * 2,
        (2, b""),
        (2, b"<>"),
        (3, passage[:49].encode()),
        (None, passage.encode()),
    ]


def test_finds_all_duplicates_when_input_partitioning_changes_between_steps(
    spark, configure, monkeypatch, out
):
    texts = dict.fromkeys(range(3), generate_prose(Random(5), 60))
    for doc in texts.items():
        documents(spark, [doc]).select("doc_id", "text").repartition(1).write.mode(
            "append"
        ).parquet(out)

    def save_and_change_partitioning(df):
        saved_df = save(df)
        configure({"spark.sql.files.minPartitionNum": len(texts)})
        return saved_df

    configure({"spark.sql.files.minPartitionNum": 1})
    monkeypatch.setattr(repeats, "save", save_and_change_partitioning)
    assert collect_by_id(
        remove_duplicate_substrings(spark.read.parquet(out))
    ) == brute_force.remove_repeated_spans(texts)


def test_repeat_removal_matches_brute_force_on_sample_data(spark, sample_data):
    texts = load_sample_texts(sample_data)
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
        )
        for doc_id, (spans, kept) in brute_force.remove_repeated_spans(texts).items()
    ]
    assert rows(repeat_removal(spark, str(sample_data / "sf0.001"))) == expected


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, docs):
    assert collect_by_id(remove_duplicate_substrings(documents(spark, docs))) == {
        doc_id: ([], b"") for doc_id, _ in docs
    }
