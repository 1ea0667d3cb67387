"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession

from streamlens.session import build_session
from tests.support import Dataset

# The tests run thousands of tiny stages, so tune the JVM for fast startup rather than peak JIT performance.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
# Without its native library, Hadoop spawns a process for every local file it writes.
_VFORK_JVM_OPTION = "-Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # The session time zone is deliberately not UTC, to catch results that depend on it.
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{_FAST_STARTUP_JVM_OPTIONS} {_VFORK_JVM_OPTION}",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("streamlens-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def data(tmp_path: Path) -> Dataset:
    """Return empty input tables for a test to populate."""
    return Dataset(tmp_path / "data")


@pytest.fixture
def out(tmp_path: Path) -> str:
    """Return a temporary path for job output."""
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="module")
def together(
    spark: SparkSession,
) -> Iterator[Callable[[pytest.FixtureRequest, Callable], None]]:
    """Run ``check(session, name)`` concurrently for all selected cases of a test and report the current case's result.

    A single job on a tiny table leaves most cores idle. Each case gets its own Spark session.
    """
    futures: dict[str, Future] = {}

    def run_cases(
        request: pytest.FixtureRequest, check: Callable[[SparkSession, str], None]
    ) -> None:
        for item in request.session.items:
            if (
                getattr(item, "function", None) is request.function
                and item.nodeid not in futures
            ):
                futures[item.nodeid] = pool.submit(
                    check, spark.newSession(), item.callspec.params["name"]
                )
        futures[request.node.nodeid].result()

    ensure_callback_server_started(
        spark.sparkContext._gateway
    )  # Start it once here, not from concurrent batch handlers
    pool = ThreadPoolExecutor(4)
    yield run_cases
    pool.shutdown(cancel_futures=True)
