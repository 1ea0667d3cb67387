"""Tests for the auction and event stream workloads. All personal data is fictional."""

import math

import pytest

from streamlens.jobs.workloads.auctions import (
    auction_category_price,
    auction_hot_items,
    auction_local_items,
)
from streamlens.jobs.workloads.events import invalid_transitions
from streamlens.jobs.workloads.learning import (
    incremental_learning_job,
    work_time_forecast,
)
from streamlens.operators.events import ALLOWED_TRANSITIONS
from streamlens.sinks.folder import JobFolder
from streamlens.streaming.keyed_state import StateMachine
from tests.support import read_all_versions, read_published, rows

SECOND_US = 1_000_000
HOUR_US = 3600 * SECOND_US


def make_auction(
    auction_id, seller_id=1, category=10, opened=0, expires=10 * SECOND_US
):
    return auction_id, seller_id, category, "item", None, 1, 1, opened, expires


def test_hot_items_includes_tie_caused_by_late_bid(spark, data, out):
    data.add(
        "bids", [(1, 1, 1, 0), (1, 1, 1, 0), (2, 1, 1, 0), (3, 1, 1, 99 * SECOND_US)]
    )
    auction_hot_items(spark, data.path, out, slide_ms=10_000, end_of_input=False)
    data.add("bids", [(2, None, None, 10 * SECOND_US - 1)])
    assert rows(auction_hot_items(spark, data.path, out, slide_ms=10_000)) == [
        (0, 1, 2),
        (0, 2, 2),
        (90_000, 3, 1),
    ]


def test_local_items_joins_seller_arriving_after_restart(spark, configure, data, out):
    configure({"spark.sql.shuffle.partitions": 2})
    data.add(
        "auctions",
        [make_auction(1), make_auction(2, category=11), make_auction(3, seller_id=2)],
    )
    assert rows(auction_local_items(spark, data.path, out)) == []
    data.add("auctions", [make_auction(1)])
    data.add(
        "persons",
        [(1, "Ada", None, None, "OR", HOUR_US), (2, "Bo", None, None, "or", 0)] * 2,
    )
    assert rows(auction_local_items(spark, data.path, out)) == [(1, "Ada", None, "OR")]


def test_bid_interval_includes_open_time_and_excludes_expiry(spark, data, out):
    data.add(
        "auctions",
        [
            make_auction(1),
            make_auction(2),
            make_auction(3, category=None),
            make_auction(4, expires=None),
        ],
    )
    data.add("bids", [(1, 1, 10, 0), (1, 1, 99, -1), (1, 1, 99, 10 * SECOND_US)])
    data.add("bids", [(2, 1, 15, 5), (3, 1, 7, 5), (4, 1, 99, 5)])
    assert rows(auction_category_price(spark, data.path, out)) == [
        (10, 2, 12.5),
        (None, 1, 7.0),
    ]


def test_state_machine_persists_state_and_quarantines_late_events(spark, data, out):
    data.add("events", [(1, 10, 7, "signup"), (2, 20, 7, "view")])
    invalid_transitions(spark, data.path, out)
    data.add(
        "events",
        [
            (2, 20, 7, "view"),
            (3, 30, 7, "purchase"),
            (4, 40, 7, "view"),
            (0, 5, 7, "error"),
        ],
    )
    assert rows(invalid_transitions(spark, data.path, out)) == [
        (7, 2, 3, "view", "purchase")
    ]
    assert rows(
        StateMachine(JobFolder(spark, out, "test"), ALLOWED_TRANSITIONS).late(),
        "event_id",
    ) == [(0,)]


@pytest.mark.parametrize("cut", [1, 2, 3])
def test_batch_boundary_between_equal_timestamps_does_not_change_alerts(
    spark, data, out, cut
):
    events = [(1, 10, 7, "signup"), (3, 20, 7, "view"), (2, 20, 7, "purchase")]
    for batch in filter(None, (events[:cut], events[cut:])):
        data.add("events", batch)
        alerts = rows(invalid_transitions(spark, data.path, out))
    assert alerts == [(7, 1, 2, "signup", "purchase")]
    assert read_all_versions(spark, out, "alerts").count() == 1
    with pytest.raises(ValueError, match="cannot be resumed"):
        invalid_transitions(spark, data.path, out, allowed={"view": ["view"]})


def test_forecast_beats_constant_baseline_and_scores_each_request_once(
    spark, sample_data, out
):
    data_dir = sample_data / "sf0.01"
    requests_df = spark.read.parquet(str(data_dir / "work_requests.parquet")).distinct()
    assert rows(work_time_forecast(spark, str(data_dir), out), "request_id") == rows(
        requests_df, "request_id"
    )
    ((n, rmse, baseline_rmse),) = rows(read_published(spark, out, "quality"))
    assert n > 0.7 * requests_df.count() and rmse < 0.6 * baseline_rmse


def test_model_improves_across_restart_without_rescoring_events(spark, data, out):
    def make_daily_events(day):
        hours = [24 * day + quarter / 4 for quarter in range(96)]
        return [
            (
                day,
                int(hour * HOUR_US),
                1,
                "view",
                50 + 20 * math.sin(math.tau * hour / 24),
            )
            for hour in hours
        ]

    data.add("events", make_daily_events(0) + make_daily_events(1))
    initial_scores = rows(incremental_learning_job(spark, data.path, out))
    data.add("events", make_daily_events(2))
    scores_df = incremental_learning_job(spark, data.path, out)

    assert set(initial_scores) < set(rows(scores_df))
    errors_df = (
        scores_df.selectExpr("trained_on", "abs(value - predicted) AS error")
        .groupBy("trained_on")
        .max("error")
    )
    assert rows(errors_df) == [
        (0, None),
        (96, pytest.approx(20 / 49)),
        (192, pytest.approx(20 / 97)),
    ]
