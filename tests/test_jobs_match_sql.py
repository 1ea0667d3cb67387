"""Run every job on the sample tables. Jobs with equivalent SQL are checked against it, including on edge-case tables."""

import pytest

from streamlens.jobs.catalog import all_jobs, equivalent_sql
from streamlens.session import (
    BLOCK_WIDTH_CONF,
    BYTES_PER_BATCH_CONF,
    ROWS_PER_COMMIT_CONF,
)
from tests.awkward import generate_edge_case_tables
from tests.support import Dataset, assert_matches_sql, rows

pytestmark = pytest.mark.sweep

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if equivalent_sql(job)]


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> Dataset:
    dataset = Dataset(tmp_path_factory.mktemp("awkward"))
    for name, table in generate_edge_case_tables().items():
        dataset.add(name, table[::2])
        dataset.add(name, table[1::2])
    return dataset


@pytest.mark.parametrize("name", JOBS)
def test_job_on_sample_tables(request, together, sample_data, name):
    def check_job(session, name):
        data_dir = str(sample_data / "sf0.01")
        result_df = JOBS[name](session, data_dir)
        assert (
            assert_matches_sql(result_df, JOBS[name], data_dir)
            if name in JOBS_WITH_SQL
            else len(rows(result_df))
        ) > 0

    together(request, check_job)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_on_edge_cases_with_small_blocks_and_multiple_micro_batches(
    request, together, awkward, name
):
    def check_job(session, name):
        settings = {
            BLOCK_WIDTH_CONF: 40,
            BYTES_PER_BATCH_CONF: 1,
            ROWS_PER_COMMIT_CONF: 250,
            "spark.sql.shuffle.partitions": 3,
        }
        for key, value in settings.items():
            session.conf.set(key, str(value))
        assert (
            assert_matches_sql(
                JOBS[name](session, awkward.path), JOBS[name], awkward.path
            )
            > 0
        )

    together(request, check_job)
