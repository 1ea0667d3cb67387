"""Tests for table sinks, report files and the results store."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, isnull

from streamlens import storage
from streamlens.jobs.ingest.runs import results_store_job
from streamlens.sinks.folder import JobFolder
from streamlens.sinks.results_store import load_runs, store_runs
from streamlens.sinks.tables import KeyedTable, VersionedFolder
from streamlens.sources.tables import SCHEMAS
from tests.support import (
    Dataset,
    read_all_versions,
    create_df,
    polls,
    rows,
    count_started_threads,
)

KEY_VALUE_SCHEMA = "key long, value long"


def test_versioned_write_is_atomic_and_idempotent(spark, out):
    folder = VersionedFolder(spark, out)
    with pytest.raises(PySparkException, match="disk on fire"):
        folder.write(
            spark.range(2).filter(isnull(assert_true(col("id") == 0, "disk on fire"))),
            0,
        )
    assert rows(folder.read("id long")) == []
    folder.write(spark.range(2), 0)
    folder.write(spark.range(9), 0)
    assert (
        rows(folder.read("id long"))
        == rows(spark.read.parquet(out), "id")
        == [(0,), (1,)]
    )


def test_keyed_table_upserts_match_dict_across_compactions(spark, out):
    table, expected = (
        KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"], max_changes=2),
        {},
    )
    for changes in (
        {1: 1, 2: 2, 3: None},
        {None: 5, 1: 10},
        {2: None},
        {2: 20, None: 6},
        {1: None, 9: None},
    ):
        table.upsert(
            create_df(spark, KEY_VALUE_SCHEMA, changes.items()),
            delete_if=isnull("value"),
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert dict(rows(table.read())) == expected
    assert VersionedFolder(spark, f"{out}/snapshots").versions() == [0]
    assert VersionedFolder(spark, f"{out}/changes-1").versions() == [3]


def test_compaction_avoids_full_rewrite_of_growing_table(spark, out):
    table = KeyedTable(spark, f"{out}/table", KEY_VALUE_SCHEMA, ["key"], max_changes=1)
    for key in range(6):
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(key, key)]))
    assert rows(table.read()) == [(key, key) for key in range(6)]
    assert rows(read_all_versions(spark, out, "table").groupBy("key").count()) == list(
        enumerate([1, 3, 3, 3, 3, 1])
    )


def test_replace_writes_only_changed_rows(spark, out):
    table = KeyedTable(spark, f"{out}/table", KEY_VALUE_SCHEMA, ["key"])
    table.replace(
        create_df(spark, KEY_VALUE_SCHEMA, [(1, None), (2, 2), (3, 3), (4, 4)])
    )
    for _ in range(2):
        table.replace(
            create_df(spark, KEY_VALUE_SCHEMA, [(1, None), (2, 20), (5, 5)]),
            among=create_df(spark, "key long", [(3,)]),
        )
    assert rows(table.read()) == [(1, None), (2, 20), (4, 4), (5, 5)]
    assert rows(read_all_versions(spark, out, "table/changes"), "key", "_deleted") == [
        (2, False),
        (3, True),
        (5, False),
    ]


def test_accumulate_is_idempotent_for_replayed_batch(spark, out):
    table = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"])
    for version, partial_sums in (
        (0, [(1, 1), (2, 2)]),
        (1, [(1, 10)]),
        (1, [(1, 10)]),
    ):
        table.accumulate(
            create_df(spark, KEY_VALUE_SCHEMA, partial_sums),
            [F.sum("value").alias("value")],
            version,
        )
    assert rows(table.read()) == [(1, 11), (2, 2)]


def test_job_folders_default_to_unique_paths_under_shared_folder(spark):
    first_root, second_root = (JobFolder(spark, None, "job").root for _ in range(2))
    assert first_root != second_root
    assert first_root.startswith(storage.get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        storage.get_shared_folder(
            SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": "/x"})
        )
        == "/x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_results_store_round_trips_special_characters_and_splits_large_runs(spark, out):
    # Synthetic strings that would break a line format without proper escaping.
    texts = [
        None,
        "",
        " ",
        " a\tb ",
        "a\r\nb",
        r"\N",
        r"\E",
        '"quoted"',
        "100%+%20",
        "\ufeffgröße 測",
        "#x",
    ]
    tables = {
        "experiment_runs": [
            (run_id, 1, 1, 0, text) for run_id, text in enumerate(texts)
        ],
        "kill_records": [(run_id, text, 0, 1, -5) for run_id, text in enumerate(texts)],
        "offset_polls": polls(0, range(99)),
    }
    store_runs(
        out,
        *(create_df(spark, SCHEMAS[name], values) for name, values in tables.items()),
        lines_per_file=40,
    )
    loaded_tables = load_runs(spark, out)
    assert [
        rows(loaded_tables[name]) for name in ("config", "kills", "offsets")
    ] == list(tables.values())

    offset_files = Path(out).glob("run_id=0/table=offsets/part-*")
    assert [file.read_text().splitlines()[0] for file in offset_files] == [
        "topic\tpart_no\ttime_ms\thigh_offset"
    ] * 3
    assert [
        file.read_text() for file in Path(out).glob("run_id=10/table=kills/part-*")
    ] == ["#x 0 1 -5\n"]


def test_results_store_overwrites_only_reingested_run(spark, data, out, tmp_path):
    data.add("experiment_runs", [(1, 1, 1, 0, "old"), (2, 1, 2, 0, "other")])
    data.add(
        "kill_records",
        [(1, "a", 0, 0, 5), (2, "b", 0, 0, 6), (3, "unknown run", 0, 0, 7)],
    )
    results_store_job(spark, data.path, out)
    other_run_paths = sorted(Path(out, "store", "run_id=2").rglob("*"))

    updated_data = Dataset(tmp_path / "again")
    updated_data.add("experiment_runs", [(1, 1, 1, 0, "new")])
    updated_data.add("offset_polls", polls(1, [4]))
    summary = rows(results_store_job(spark, updated_data.path, out))
    assert summary == [
        (1, 1, 1, "new", 0, 2, None, 4),
        (2, 1, 2, "other", 1, 0, 6, None),
    ]
    assert sorted(Path(out, "store", "run_id=2").rglob("*")) == other_run_paths
    files = Path(out, "store", "run_id=1").rglob("part-*")
    assert sorted(file.parent.name for file in files) == [
        "table=config",
        "table=offsets",
    ]


def test_results_store_does_not_spawn_process_per_run(spark, data, out):
    data.add("experiment_runs", [(run_id, 1, 1, 0, "text") for run_id in range(500)])
    data.add("kill_records", [(run_id, "a", 0, 0, run_id) for run_id in range(500)])
    threads_before = count_started_threads(spark)
    summary = rows(results_store_job(spark, data.path, out))
    assert count_started_threads(spark) - threads_before < 500
    assert summary == [
        (run_id, 1, 1, "text", 1, 0, run_id, None) for run_id in range(500)
    ]
