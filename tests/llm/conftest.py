"""Fixtures for the training-data tests."""

import pytest

from streamlens.llm import tables


@pytest.fixture(autouse=True)
def several_small_tasks(configure):
    """Spread tiny inputs across multiple partitions and Arrow batches to mimic large inputs."""
    configure(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
            "spark.sql.execution.arrow.maxBytesPerBatch": 1 << 20,
        }
    )


@pytest.fixture
def without_broadcasts(monkeypatch, configure):
    """Disable broadcasts to exercise the code paths used for large corpora."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
