"""Test that jobs with data-dependent control flow handle empty input tables."""

import pytest

from streamlens.jobs.catalog import all_jobs
from streamlens.sources.tables import SCHEMAS

pytestmark = pytest.mark.sweep

DATA_DEPENDENT_JOBS = [
    "configured_job",
    "generated_load_job",
    "hot_keys_approx",
    "incremental_learning_job",
    "keyed_stateful_map",
    "latency_baseline_clipping",
    "latency_percentiles_approx",
    "outage_detector",
    "producer_feed_job",
    "results_store_job",
    "route_by_key",
    "throughput_report_job",
]


@pytest.mark.parametrize("name", DATA_DEPENDENT_JOBS)
def test_empty_input_returns_no_rows(spark, data, name):
    for table in SCHEMAS:
        data.add(table, [])
    assert all_jobs()[name](spark, data.path).collect() == []
