"""Streaming jobs over online auction data. Each job keeps late rows and resumes from its ``out_dir``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from streamlens.operators.auctions import (
    PERSON_ACTIVITY_KEY,
    count_bids_per_pane,
    update_category_prices,
    filter_valid_bids,
    find_top_auctions,
    collect_person_activity,
    local_items,
    new_sellers,
    find_outbid_auctions,
)
from streamlens.operators.joins import salted_join
from streamlens.operators.windows import PANE_KEY, SlidingWindow, with_tumbling_window
from streamlens.sinks.folder import JobFolder
from streamlens.sinks.streams import foreach_batch_sink
from streamlens.sources.tables import read_table, stream_table
from streamlens.storage import cached
from streamlens.streaming.joins import compute_salts_by_key
from streamlens.streaming.runner import (
    finalise_windows,
    run_queries,
    run_to_files,
    run_to_table,
)

_CATEGORY_PRICES_SCHEMA = (
    "category int, n_auctions long, price_sum decimal(38, 0), mean_price double"
)


def auction_hot_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size_ms: int = 10_000,
    slide_ms: int = 5000,
    end_of_input: bool = True,
) -> DataFrame:
    """Stream the auctions with the most bids in each sliding window. Results are written at the end of input."""
    window = SlidingWindow(size_ms, slide_ms)
    folder = JobFolder.resumable(spark, out_dir, "hot_items", windows=window)
    bid_counts = count_bids_per_pane(stream_table(spark, data_dir, "bids"), window)
    panes = run_to_table(folder, "open_windows", bid_counts, [*PANE_KEY, "auction_id"])
    return finalise_windows(
        folder,
        find_top_auctions(panes.read(), window),
        ["window_start_ms", "auction_id"],
        end_of_input,
    )


def auction_local_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    category: int = 10,
    states: Sequence[str] = ("OR", "ID", "CA"),
) -> DataFrame:
    """Stream the auctions of one category whose seller lives in one of the given states, each written once."""
    folder = JobFolder.resumable(
        spark, out_dir, "local_items", category=category, states=sorted(states)
    )
    salts = compute_salts_by_key(
        folder, read_table(spark, data_dir, "auctions"), "seller_id"
    )
    persons = stream_table(spark, data_dir, "persons")
    auctions = stream_table(spark, data_dir, "auctions")
    return run_to_files(
        folder, "matches", local_items(persons, auctions, category, states, salts)
    )


def auction_category_price(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the mean winning bid of each category, publishing the current ``prices`` after every micro-batch."""
    folder = JobFolder.resumable(spark, out_dir, "category_price")
    winning_bids = folder.keyed_table(
        "winning_bids", "auction_id long, price long", ["auction_id"]
    )
    prices = folder.versioned("prices")

    def update_prices(valid_bids: DataFrame, batch_id: int) -> None:
        with cached(
            find_outbid_auctions(
                valid_bids,
                winning_bids.read(matching=valid_bids.select("auction_id").distinct()),
            )
        ) as outbid_auctions:
            prices.write(
                update_category_prices(
                    prices.read_latest(_CATEGORY_PRICES_SCHEMA), outbid_auctions
                ),
                batch_id,
            )
            winning_bids.upsert(outbid_auctions, batch_id)

    salts = compute_salts_by_key(
        folder, read_table(spark, data_dir, "bids"), "auction_id"
    )
    bids = stream_table(spark, data_dir, "bids")
    auctions = stream_table(spark, data_dir, "auctions")
    run_queries(
        folder,
        prices=foreach_batch_sink(
            filter_valid_bids(bids, auctions, salts), update_prices
        ),
    )
    return prices.read_latest(_CATEGORY_PRICES_SCHEMA).drop("price_sum")


def auction_new_sellers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size_ms: int = 10_000,
    end_of_input: bool = True,
) -> DataFrame:
    """Stream the people who registered and opened an auction in the same tumbling window, each written once."""
    folder = JobFolder.resumable(spark, out_dir, "new_sellers", size_ms=size_ms)
    persons = stream_table(spark, data_dir, "persons")
    auctions = stream_table(spark, data_dir, "auctions")
    activity = run_to_table(
        folder,
        "open_windows",
        collect_person_activity(persons, auctions, size_ms),
        PERSON_ACTIVITY_KEY,
    )
    return finalise_windows(
        folder, new_sellers(activity.read()), ["person_id"], end_of_input
    )


def window_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size_ms: int = 10_000,
) -> DataFrame:
    """Join each auction to its bids from the tumbling window in which it opened, writing each pair once."""
    folder = JobFolder.resumable(spark, out_dir, "window_join", size_ms=size_ms)
    join_keys = ["auction_id", "window_start_ms"]
    bids = with_tumbling_window(
        stream_table(spark, data_dir, "bids"), "bid_at", size_ms
    )
    auctions = with_tumbling_window(
        stream_table(spark, data_dir, "auctions"), "opened_at", size_ms
    )
    salts = compute_salts_by_key(
        folder, read_table(spark, data_dir, "bids"), "auction_id"
    )
    joined_df = salted_join(
        bids, auctions, join_keys, struct("bidder_id", "price", "bid_at"), salts
    )
    return run_to_files(
        folder,
        "pairs",
        joined_df.select(*join_keys, "seller_id", "initial_bid", "bidder_id", "price"),
    )
