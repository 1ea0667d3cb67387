"""Tests for physical plan properties that affect job scalability."""

import inspect
import re

import pytest
from pyspark.sql import DataFrameWriter

from streamlens.jobs.catalog import all_jobs

JOBS = all_jobs()
READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if "out_dir" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan(spark, sample_data, capsys):
    def explain(name):
        JOBS[name](spark, str(sample_data / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def explain_writes(monkeypatch):
    """Patch DataFrameWriter to print the physical plan before each write."""

    def with_explain(write):
        def explain_and_write(writer, path):
            writer._df.explain()
            write(writer, path)

        return explain_and_write

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_explain(getattr(DataFrameWriter, method))
        )


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_forced_broadcast_cross_join_or_python_udf(plan, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert not re.search("Broadcast|CartesianProduct|EvalPython", plan(name))


@pytest.mark.parametrize(
    ("name", "writes", "shuffles"),
    [
        ("decode_messages", 1, 1),
        ("ingest_output_log", 2, 2),
        ("route_by_key", 1, 0),
        ("generated_load_job", 2, 4),
        ("throughput_report_job", 2, 8),
        ("latency_report_job", 4, 12),
    ],
)
def test_write_plans_stay_within_shuffle_budget(
    spark, sample_data, configure, explain_writes, capsys, name, writes, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    JOBS[name](spark, str(sample_data / "sf0.001"))
    plans = capsys.readouterr().out
    assert not re.search("Broadcast|CartesianProduct|EvalPython", plans)
    assert (
        plans.count("Physical Plan") == writes and plans.count("Exchange") <= shuffles
    )


def test_throughput_sorts_polls_once(plan):
    assert len(re.findall(r"\) Sort\n", plan("partition_throughput"))) == 1
    assert len(re.findall(r"\) Window\n", plan("active_mean_throughput"))) == 2


def test_filters_are_pushed_down(plan):
    assert "EqualTo(topic,benchmark-output)" in plan("recovery_impact")
    assert re.search(
        r"PushedFilters: .*EqualTo\(file_name,master\).*StringEndsWith",
        plan("failed_tasks"),
    )


def test_offsets_as_of_scans_once_and_prunes_payload_column(plan, explain_writes):
    plan_text = plan("offsets_as_of")
    assert (
        "payload" not in plan_text
        and len(
            re.findall(
                r"FileScan parquet \[run_id#\w+,part_no#\w+,log_offset", plan_text
            )
        )
        == 1
    )


def test_tick_sample_parses_payloads_once_and_shuffles_once(plan):
    plan_text = plan("tick_sample")
    assert len([line for line in plan_text.splitlines() if "from_json" in line]) == 1
    assert len(re.findall(r"\) Exchange", plan_text)) == 1


def test_output_preview_applies_partial_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 36, Partial", plan("output_preview"))
