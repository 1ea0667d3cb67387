"""Queries over online auction streams: person registrations, new auctions and bids.

Based on Tucker, Tufte, Papadimos and Maier, "NEXMark: A Benchmark for Queries over Data Streams".
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_millis,
)

from streamlens.functions.numbers import to_decimal
from streamlens.operators.joins import null_safe_join, salted_join
from streamlens.operators.windows import (
    SlidingWindow,
    roll_up_panes,
    with_tumbling_window,
)

PERSON_ACTIVITY_KEY = ("person_id", "window_start_ms", "auction_id")


def count_bids_per_pane(bids: DataFrame, window: SlidingWindow) -> DataFrame:
    """Count the bids per auction and pane. Supports batch and streaming DataFrames."""
    return bids.groupBy(*window.pane_of(unix_millis("bid_at")), "auction_id").agg(
        count("*").alias("n_bids")
    )


def find_top_auctions(panes: DataFrame, window: SlidingWindow) -> DataFrame:
    """Return the auctions with the most bids per window, including ties, from ``count_bids_per_pane`` output."""
    bid_counts = roll_up_panes(panes, ["auction_id"], [F.sum("n_bids").alias("n_bids")])
    max_counts = bid_counts.groupBy("window_no").agg(F.max("n_bids").alias("n_bids"))
    return null_safe_join(
        bid_counts, max_counts, ["window_no", "n_bids"], "left_semi"
    ).select(window.start_ms(), "auction_id", "n_bids")


def local_items(
    persons: DataFrame,
    auctions: DataFrame,
    category: int,
    states: Sequence[str],
    n_salts: Column | int,
) -> DataFrame:
    """Return the auctions in ``category`` whose seller lives in one of ``states``.

    The join is salted to spread each seller's auctions over ``n_salts`` tasks.
    Supports batch and streaming DataFrames.
    """
    sellers = persons.filter(col("state_code").isin(*states)).select(
        col("person_id").alias("seller_id"), "full_name", "city", "state_code"
    )
    category_auctions = auctions.filter(col("category") == category).select(
        "auction_id", "seller_id"
    )
    joined = salted_join(
        category_auctions.distinct(),
        sellers.distinct(),
        ["seller_id"],
        col("auction_id"),
        n_salts,
    )
    return joined.select("auction_id", "full_name", "city", "state_code")


def filter_valid_bids(
    bids: DataFrame, auctions: DataFrame, n_salts: Column | int
) -> DataFrame:
    """Return the ``price`` and ``category`` of bids placed while their auction was open.

    Supports batch and streaming DataFrames.
    """
    priced_bids = bids.filter(isnotnull("price")).select(
        "auction_id", "price", "bid_at"
    )
    auction_periods = auctions.filter(isnotnull("expires_at")).select(
        "auction_id", "category", "opened_at", "expires_at"
    )
    joined = salted_join(
        priced_bids, auction_periods, ["auction_id"], struct("price", "bid_at"), n_salts
    )
    is_open = (col("opened_at") <= col("bid_at")) & (col("bid_at") < col("expires_at"))
    return joined.filter(is_open).select("auction_id", "category", "price")


def find_outbid_auctions(valid_bids: DataFrame, winning_bids: DataFrame) -> DataFrame:
    """Return the auctions whose highest valid bid (``price``) exceeds the current winning bid (``old_price``).

    Auctions that are not yet in ``winning_bids`` are included with a null ``old_price``.
    """
    highest_bids = valid_bids.groupBy("auction_id", "category").agg(
        F.max("price").alias("price")
    )
    joined = null_safe_join(
        highest_bids,
        winning_bids.select("auction_id", col("price").alias("old_price")),
        ["auction_id"],
        "left",
    )
    return joined.filter(isnull("old_price") | (col("price") > col("old_price")))


def update_category_prices(
    previous_totals: DataFrame, outbid_auctions: DataFrame
) -> DataFrame:
    """Update each category's ``n_auctions``, ``price_sum`` and ``mean_price`` from ``find_outbid_auctions`` output."""
    price_delta = to_decimal("price") - coalesce("old_price", lit(0))
    deltas = outbid_auctions.select(
        "category",
        isnull("old_price").cast("long").alias("n_auctions"),
        price_delta.alias("price_sum"),
    )
    sums = (F.sum(name).alias(name) for name in ("n_auctions", "price_sum"))
    totals = (
        previous_totals.drop("mean_price")
        .unionByName(deltas)
        .groupBy("category")
        .agg(*sums)
    )
    return totals.withColumn(
        "mean_price", col("price_sum").cast("double") / col("n_auctions")
    )


def collect_person_activity(
    persons: DataFrame, auctions: DataFrame, size_ms: int
) -> DataFrame:
    """Return registrations and opened auctions per tumbling window, deduplicated on ``PERSON_ACTIVITY_KEY``.

    Registrations have a null ``auction_id``. The inputs are unioned and aggregated instead of joined, so a
    high-volume seller is spread over all tasks. Supports batch and streaming DataFrames.
    """
    registrations = with_tumbling_window(persons, "joined_at", size_ms).select(
        "person_id", "window_start_ms", "full_name"
    )
    opened_auctions = with_tumbling_window(
        auctions.filter(isnotnull("seller_id")), "opened_at", size_ms
    ).select(col("seller_id").alias("person_id"), "window_start_ms", "auction_id")
    combined = registrations.unionByName(opened_auctions, allowMissingColumns=True)
    return combined.groupBy(*PERSON_ACTIVITY_KEY).agg(
        F.max("full_name").alias("full_name")
    )


def new_sellers(person_activity: DataFrame) -> DataFrame:
    """Return people who registered and opened an auction in the same window, from ``collect_person_activity`` output."""
    per_window = person_activity.groupBy("person_id", "window_start_ms").agg(
        bool_or(isnull("auction_id")).alias("joined"),
        F.max("full_name").alias("full_name"),
        count("auction_id").alias("n_auctions"),
    )
    sellers = per_window.filter(col("joined") & (col("n_auctions") > 0))
    return sellers.select("person_id", "full_name", "window_start_ms", "n_auctions")
