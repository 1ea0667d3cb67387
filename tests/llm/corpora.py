"""Small test corpora. All text is synthetic, and some of it is deliberately malformed."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One two THREE",
    "é" * 70,
    "測試 😀 a\u00a0b\x1fc\x00",
    "a" * 400,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "count score size node start end home part digest ids spans kept rule host path domain epoch signals chunks"


def generate_prose(rng: Random, n_words: int) -> str:
    """Generate sentences of random pseudo-words."""

    def generate_word() -> str:
        word = "".join(
            rng.choices(
                ["ta", "ri", "mo", "len", "qué", "sch", "un", "vor"],
                k=rng.randint(1, 4),
            )
        )
        return rng.choice(
            [word, word, word + ",", word.title() + ".", "the", "of", "and"]
        )

    return " ".join(generate_word() for _ in range(n_words))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Return ``text`` with random words replaced or deleted."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], [generate_prose(rng, 1)]])
    return " ".join(words)


def generate_dedup_corpus(seed: int = 1) -> dict[int, str | None]:
    """Generate a corpus for deduplication tests.

    It contains edge-case texts, a large near-duplicate cluster, a chain of near duplicates, a shared passage,
    exact duplicates and two long texts.
    """
    rng = Random(seed)
    cluster_text, shared_passage, chain_text, long_text = (
        generate_prose(rng, n_words) for n_words in (120, 60, 100, 12_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 30),
        *[cluster_text] * 30,
        cluster_text.upper(),
    ]
    texts += [
        apply_random_edits(rng, cluster_text, rng.randint(1, 5)) for _ in range(80)
    ]
    texts += [chain_text := apply_random_edits(rng, chain_text, 1) for _ in range(20)]
    texts += [
        f"{generate_prose(rng, rng.randrange(40))} {shared_passage} {generate_prose(rng, n % 9)}"
        for n in range(50)
    ]
    texts += [generate_prose(rng, rng.randrange(200)) for _ in range(40)]
    return dict(zip(rng.sample([*range(-50, 900), 2**62], len(texts)), texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in _CONFLICTING_COLUMNS.split()})


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def load_sample_texts(sample_data: Path) -> dict[int, str]:
    table = pq.read_table(sample_data / "sf0.001" / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
