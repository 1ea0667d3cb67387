"""Helpers for materialising intermediate tables and for joins that minimise shuffling of document text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit

from streamlens.session import default_settings
from streamlens.storage import materialise

MAX_BROADCAST_ROWS = 4_000_000


def save(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, allowing Spark to clean up upstream shuffle files."""
    with default_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialise(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised ``df`` if its row count allows. Otherwise joins will shuffle."""
    return broadcast(df) if _fits_broadcast(df) else df


def left_join_on_doc_id(docs: DataFrame, right_df: DataFrame) -> DataFrame:
    """Left-join a materialised ``right_df`` on ``doc_id``. If its IDs fit a broadcast, unmatched docs skip the shuffle."""
    if not _fits_broadcast(right_df):
        return docs.join(right_df, "doc_id", "left")
    doc_ids = broadcast(right_df.select("doc_id"))
    matched = docs.join(doc_ids, "doc_id", "left_semi").join(right_df, "doc_id")
    return matched.unionByName(
        docs.join(doc_ids, "doc_id", "left_anti"), allowMissingColumns=True
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def _fits_broadcast(df: DataFrame) -> bool:
    return df.count() <= MAX_BROADCAST_ROWS
