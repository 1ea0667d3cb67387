"""Queries that run each operator with production settings on its full input table in a data directory."""

import hashlib
import os

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from streamlens.llm.attention import AttentionModel
from streamlens.llm.batches import Columns, map_batches, numbers
from streamlens.llm.bpe import decode_batch, encode_texts, load_tokenizer
from streamlens.llm.embedding_dedup import find_similar_vectors
from streamlens.llm.jaccard_join import jaccard_components
from streamlens.llm.mixing import MixtureConfig, mix_sources
from streamlens.llm.quality_classifier import fit_quality_model, score_quality
from streamlens.llm.quality_rules import BASE_RULES, apply_rules
from streamlens.llm.repeats import remove_duplicate_substrings
from streamlens.llm.secret_scan import PATTERNS, find_secrets, fit_secret_tagger
from streamlens.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"

_SOURCES_BY_DOMAIN = {
    "web": range(10),
    "news": range(10, 15),
    "books": range(15, 18),
    "science": range(18, 20),
}
MIXTURE_CONFIG = MixtureConfig(
    domains={
        f"src{source_id}": domain
        for domain, sources in _SOURCES_BY_DOMAIN.items()
        for source_id in sources
    },
    domain_weights={"web": 10, "news": 4, "books": 3, "science": 3},
    lang_weights={"en": 10, "de": 4, "fr": 3, "es": 3},
    share=0.8,
    max_epochs=3,
)

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the documents that make up the training mixture."""
    return mix_sources(read_corpus_table(spark, data_dir), MIXTURE_CONFIG)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at a cosine threshold of 0.93, its duplicate group and its keep flag."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> AttentionModel:
    """Train the quality classifier on the ``labels`` table, holding out 20% for evaluation."""
    return fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether it is in the held-out split."""
    docs = read_corpus_table(spark, data_dir)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, train_quality_model(spark, docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to the features of its URL."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-match count per secret pattern, a digest of those spans, and all detected spans."""
    docs = read_corpus_table(spark, data_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(docs, fit_secret_tagger(docs), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_components(read_corpus_table(spark, data_dir))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents, and return removal counts and a digest of the remainder."""
    return remove_duplicate_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals, whether it is too short or repetitive, and whether it passes all rules."""
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in BASE_RULES])
    )
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results_df = apply_rules(read_corpus_table(spark, data_dir))
    return results_df.select(
        "doc_id", *signal_cols, base_failed.alias("base_failed"), "kept"
    )


def load_corpus_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Broadcast:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return load_tokenizer(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer = load_corpus_tokenizer(spark, tokenizer_dir)

    def compute_digests(batch: pa.RecordBatch) -> Columns:
        id_digests = [
            hashlib.sha256(numbers(row.values).astype("<u4")).hexdigest()
            for row in batch["ids"]
        ]
        text_digests = [
            hashlib.sha256(text.as_buffer()).hexdigest()
            for text in decode_batch(batch["ids"], tokenizer.value)
        ]
        return batch["doc_id"], batch["ids"].value_lengths(), id_digests, text_digests

    encoded_df = encode_texts(read_corpus_table(spark, data_dir), tokenizer)
    return map_batches(
        encoded_df,
        compute_digests,
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
