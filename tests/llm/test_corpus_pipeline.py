"""Test the corpus pipeline stages, each running on the output of the previous stage."""

import os

from tokenizers import Tokenizer

import corpus_pipeline
from streamlens.llm.queries import TOKENIZER_FILE, read_corpus_table
from streamlens.llm.tables import save
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import create_df, rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_produces_expected_output(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    stage_dfs = [read_corpus_table(spark, data_dir)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(save(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduped, redacted, mixed = (
        dict(rows(df, "doc_id", "text")) for df in stage_dfs[:-1]
    )

    labels = rows(read_corpus_table(spark, data_dir, "labels"), "doc_id", "quality")
    assert (
        filtered.items() < raw.items()
        and sum((doc_id in filtered) != quality for doc_id, quality in labels) <= 2
    )
    assert (
        deduped
        == {
            doc_id: filtered[doc_id]
            for doc_id, (_, root, _) in brute_force.find_jaccard_components(
                filtered
            ).items()
            if root == doc_id
        }
        != filtered
    )
    assert all(
        (redacted[doc_id] != text) == bool(brute_force.pattern_secrets(text))
        for doc_id, text in deduped.items()
    )
    assert not any(map(brute_force.pattern_secrets, redacted.values()))
    assert stage_dfs[3].filter("n_chars != length(text)").isEmpty()
    words_before, words_after = (
        len(brute_force.words(" ".join(texts.values()))) for texts in (redacted, mixed)
    )
    assert mixed.items() < redacted.items() and words_after >= 0.8 * words_before

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    assert dict(rows(stage_dfs[-1], "doc_id", "ids")) == {
        doc_id: tokenizer.encode(text).ids for doc_id, text in mixed.items()
    }


def test_each_stage_handles_edge_case_rows(spark, sample_data):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (50, "ONE", "en", "src1", 3),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, records))
    data_dir = str(sample_data / "sf0.001")
    ids_by_stage = {
        name: rows(stage(spark, docs_df, data_dir), "doc_id")
        for name, stage in corpus_pipeline.STAGES
    }
    assert ids_by_stage["secret_scan"] == ids_by_stage["bpe"] == rows(docs_df, "doc_id")
    assert ids_by_stage["jaccard_join"] == [
        (doc_id,) for doc_id in [*range(len(EDGE_CASE_TEXTS)), None]
    ]
    assert ids_by_stage["mix_sources"] and not {(0,), (1,), (2,)} & set(
        ids_by_stage["mix_sources"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name, schema in (
        ("documents", DOCUMENTS_SCHEMA),
        ("labels", "doc_id long, quality int"),
    ):
        create_df(spark, schema, []).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
