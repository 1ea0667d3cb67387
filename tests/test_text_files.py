"""Tests for writing many small partitioned text files."""

from pathlib import Path

import pytest
from pyspark.sql.functions import coalesce, lit

from streamlens import storage
from streamlens.jobs.cluster.network import network_report_job
from streamlens.sinks.text_files import write_lines
from tests.support import create_df, read_report_lines, rows, count_started_threads


def contents(root):
    return sorted(
        (str(file.parent.relative_to(root)), file.read_bytes())
        for file in Path(root).rglob("part-*")
    )


def test_report_does_not_spawn_process_per_series(spark, data, out):
    data.add(
        "net_snapshots",
        [(run_id, f"h{host}", 5, None) for run_id in range(50) for host in range(20)],
    )
    threads_before = count_started_threads(spark)
    network_report_job(spark, data.path, out)
    assert count_started_threads(spark) - threads_before < 1000
    assert len(contents(Path(out, "report"))) == 1000
    assert read_report_lines(out, "run_id=49", "series=network-standby-h19") == [
        ["TIME", "RX", "TX"],
        ["5", "", ""],
    ]


def test_output_is_identical_on_mounted_and_other_file_systems(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    # Synthetic partition values that would break an unescaped path.
    names = [
        None,
        "..",
        "../up",
        "a b+c",
        "100%41",
        *(f"x{chr(code)}" for code in range(1, 128)),
    ]
    values = [
        (name, position, line)
        for name in names
        for position, line in enumerate(["größe 測", "", None, "a\tb"])
    ]
    lines_df = create_df(spark, "name string, place int, line string", values)
    sorted_df = lines_df.repartition(2, "name").sortWithinPartitions("name", "place")
    write_lines(sorted_df, ["name"], f"file://{tmp_path}/mounted 1%")
    monkeypatch.setattr(storage, "mounted_path", lambda *_: None)
    write_lines(sorted_df, ["name"], f"{tmp_path}/other")
    assert contents(tmp_path / "mounted 1%") == contents(tmp_path / "other")
    loaded_df = spark.read.text(f"{tmp_path}/mounted 1%")
    assert rows(loaded_df, "name", "value") == rows(
        lines_df.select("name", coalesce("line", lit("")))
    )


def test_write_lines_raises_if_folder_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_lines(
            create_df(spark, "name string, line string", [("a", "b")]),
            ["name"],
            str(tmp_path),
        )
