"""Tests that streaming jobs produce the same results across restarts and crashes."""

import inspect
from pathlib import Path

import pytest
from streamlens.jobs.catalog import all_jobs
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, read_all_versions, rows

pytestmark = pytest.mark.sweep

DAY_US = 86_400_000_000

STREAM_INPUTS = {
    "keyed_map_job": ["input_log"],
    "keyed_window_job": ["input_log"],
    "forward_map_job": ["input_log"],
    "latest_per_key_upsert": ["messages"],
    "keyed_stateful_map": ["messages"],
    "committed_offsets_upsert": ["log_lines"],
    "live_latency_stream": ["output_log"],
    "output_stalls_stream": ["output_log"],
    "latency_breakdown_stream": ["input_log", "output_log"],
    "auction_category_price": ["auctions", "bids"],
    "auction_new_sellers": ["persons", "auctions"],
    "invalid_transitions": ["events"],
}

# These two jobs are order-sensitive and need sorted input; the others get their rows in random order.
STREAM_SORT_KEYS = {
    "keyed_stateful_map": lambda row: (row[4], row[1], row[0]),
    "invalid_transitions": lambda row: row[1] or 0,
}


def test_join_writes_no_duplicates_after_crash_before_checkpoint_commit(
    spark, configure, data, out
):
    configure({"spark.sql.shuffle.partitions": 2})
    job = all_jobs()["window_join"]
    tables = generate_edge_case_tables()
    for batch_id in range(2):
        for table in ("auctions", "bids"):
            data.add(table, tables[table][batch_id::2])
        job(spark, data.path, out)
        for commit_file in (f"{batch_id}", f".{batch_id}.crc"):
            Path(out, "checkpoints", "pairs", "commits", commit_file).unlink()
        result = job(spark, data.path, out)
    assert assert_matches_sql(result, job, data.path) > 0


@pytest.mark.parametrize(
    "name",
    [
        "keyed_window_job",
        "forward_window_job",
        "auction_hot_items",
        "auction_new_sellers",
        "top_value_window",
    ],
)
def test_resuming_after_end_of_input_writes_no_duplicate_windows(
    spark, configure, data, out, name
):
    configure({"spark.sql.shuffle.partitions": 2})
    counts = []
    for day in (1, 2):
        data.add("input_log", [(1, 0, day, 0, f"{day * DAY_US} 0")])
        data.add("bids", [(day, day, 5, day * DAY_US)])
        data.add("persons", [(day, None, None, None, None, day * DAY_US)])
        data.add("auctions", [(day, day, 10, None, None, 1, 1, day * DAY_US)])
        data.add("events", [(day, day * DAY_US, 1, "view", 1.0)])
        result = all_jobs()[name](spark, data.path, out)
        counts.append(result.count())
    assert counts[1] == 2 * counts[0] > 0
    assert rows(read_all_versions(spark, out, "windows"), *result.columns) == rows(
        result
    )
