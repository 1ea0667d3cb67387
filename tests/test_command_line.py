"""Test the command-line interface and the job catalog."""

import inspect

import pytest

import streamlens.__main__ as command_line
from streamlens.jobs.catalog import all_jobs, summary
from streamlens.session import get_trigger_interval
from tests.support import read_published, rows


def test_every_job_is_documented_and_requires_only_spark_and_data_dir():
    for job in all_jobs().values():
        required = [
            name
            for name, param in inspect.signature(job).parameters.items()
            if param.default is param.empty
        ]
        assert required == ["spark", "data_dir"]
        assert summary(job).endswith(".")


def test_list_and_describe(capsys):
    command_line.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_jobs())
    command_line.main(["describe", "keyed_map_job"])
    assert "depth = 2" in capsys.readouterr().out


def test_run_passes_parameters_and_writes_the_result(spark, monkeypatch, data, out):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    data.add("input_log", [(1, 0, 0, 0, "5 0")])
    command_line.main(
        ["run", "decode_messages", data.path, "--out", out, "--set", "keyspace=10"]
    )
    assert rows(read_published(spark, out, "result"), "msg_key") == [(3,)]
    assert rows(read_published(spark, out, "decoded"), "msg_key") == [(3,)]


def test_follow_sets_the_trigger_interval(spark, monkeypatch, data, out):
    def show_interval(spark, data_dir):
        return spark.range(get_trigger_interval(spark), get_trigger_interval(spark) + 1)

    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    monkeypatch.setattr(
        command_line, "all_jobs", lambda: {"show_interval": show_interval}
    )
    command_line.main(["run", "show_interval", data.path, "--out", out, "--follow"])
    assert rows(read_published(spark, out, "result")) == [(5000,)]
    assert get_trigger_interval(spark) is None


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["run", "decode_messages", "tables", "--set", "depth=1"],
            "no parameter depth",
        ),
        (["describe", "keyed_mapjob"], "the nearest are keyed_map_job"),
    ],
)
def test_invalid_arguments_exit_with_a_descriptive_error(capsys, arguments, message):
    with pytest.raises(SystemExit):
        command_line.main(arguments)
    assert message in capsys.readouterr().err
