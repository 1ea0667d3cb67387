"""Corpus preprocessing pipeline: quality filtering, near-deduplication, secret redaction, source mixing, tokenization.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input columns.
Empty input produces empty output; see the operator docstrings for null and duplicate handling.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, max_by, size, struct, xxhash64

from streamlens.llm.bpe import encode_texts
from streamlens.llm.jaccard_join import jaccard_components
from streamlens.llm.mixing import mix_sources
from streamlens.llm.quality_classifier import filter_by_quality_score
from streamlens.llm.queries import (
    QUALITY_THRESHOLD,
    MIXTURE_CONFIG,
    load_corpus_tokenizer,
    train_quality_model,
    read_corpus_table,
)
from streamlens.llm.secret_scan import fit_secret_tagger, redact_secrets
from streamlens.llm.tables import broadcast_if_small, save


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the ``labels`` table. Without labels, all rows are kept."""
    return filter_by_quality_score(
        docs, train_quality_model(spark, docs, sf_dir), QUALITY_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Rows without words or an id are not clustered."""
    components = (
        jaccard_components(docs).dropna().groupBy("doc_id", "component_id").count()
    )
    duplicates = save(components.filter("doc_id != component_id OR count > 1"))
    unique_docs = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_canonical_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    repeated_docs = docs.join(
        broadcast_if_small(repeated_canonical_ids), "doc_id", "left_semi"
    )
    deduplicated = repeated_docs.groupBy("doc_id").agg(
        max_by(struct(*docs.columns), xxhash64("text")).alias("row")
    )
    return unique_docs.unionByName(deduplicated.select("row.*")).select(docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No rows are dropped."""
    return redact_secrets(docs, fit_secret_tagger(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by id using the mixture config. A single epoch avoids reintroducing duplicates."""
    sampled_ids = save(
        mix_sources(
            docs.dropna(subset="doc_id"), replace(MIXTURE_CONFIG, max_epochs=1)
        ).select("doc_id")
    )
    return docs.join(broadcast_if_small(sampled_ids), "doc_id", "left_semi").select(
        docs.columns
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, the token ``ids``, their ``decoded`` text and ``n_tokens``."""
    return encode_texts(docs, load_corpus_tokenizer(spark), decode=True).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", drop_near_copies),
    ("secret_scan", redact),
    ("mix_sources", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result to the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs
