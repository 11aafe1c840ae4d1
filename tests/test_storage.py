"""Tests for scratch directories, publishing, and append and upsert tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from tallyframe.session import run_concurrently
from tallyframe.sinks.files import FolderWriter
from tallyframe.storage.publishing import write_tables_by_column
from tallyframe.storage.tables import AppendTable, KeyedTable
from tallyframe.storage.workspace import (
    materialize,
    scratch_folder,
    scratch_scope,
    shared_folder,
)
from tests.helpers import assert_same_rows, create_df, month, collect_rows

SCHEMA = "key string, value bigint"


def test_scratch_folder_is_created_in_shared_folder_and_removed_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scratch_dir = Path(scratch_folder(spark))
        assert scratch_dir.is_dir() and scratch_dir.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_dir.exists()
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_shared_folder_defaults_to_warehouse_dir_in_local_mode():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/warehouse"}, sparkContext=context
    )
    assert shared_folder(session) == "file:/warehouse"


def test_scratch_scope_cleans_up_concurrently_created_folders_on_failure(spark):
    scratch_dirs = []

    def create_scratch_and_fail():
        scratch_dirs.append(Path(scratch_folder(spark)))
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"), scratch_scope():
        run_concurrently(spark, create_scratch_and_fail, create_scratch_and_fail)
    assert len(scratch_dirs) == 2 and not any(
        folder.exists() for folder in scratch_dirs
    )


def test_write_tables_by_column_writes_all_targets_including_empty(spark, tmp_path):
    targets = {key: f"{tmp_path}/{key}" for key in "abc"}
    write_tables_by_column(
        create_df(spark, SCHEMA, [("a", 1), ("b", 2), ("a", 3)]), "key", targets
    )
    actual = {
        key: sorted(collect_rows(spark.read.parquet(target)))
        for key, target in targets.items()
    }
    assert actual == {"a": [(1,), (3,)], "b": [(2,)], "c": []}
    assert sorted(path.name for path in tmp_path.iterdir()) == list(targets)


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.read().count() == 0
    df = create_df(spark, SCHEMA, [("a", 1), ("a", 1)])

    table.append("first", df)
    table.append("first", df)
    with pytest.raises(Exception, match="stopped"):
        table.append(
            "second", df.union(df.withColumn("value", raise_error(lit("stopped"))))
        )

    assert_same_rows(table.read(), df)
    assert table.batch_names() == ["first"]
    with pytest.raises(ValueError, match="batch name"):
        table.append("../elsewhere", df)


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_batches=3)
    batches = [
        {"a": 1, "b": 1, None: 1},
        {"b": 2, "c": 2},
        {"c": None, None: 3},
        {},
        {"a": 5},
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        table.upsert(f"batch-{batch_id}", create_df(spark, SCHEMA, changes.items()))
        expected |= changes
        assert_same_rows(table.read(), expected.items())

    table.upsert("batch-0", create_df(spark, SCHEMA, batches[0].items()))
    assert_same_rows(table.read(), expected.items())
    assert not any("batch-0" in path for path in table.read().inputFiles())


def test_append_table_compacts_by_level_and_prunes_month_partitions(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path), "day date, value bigint", dated_by="day", max_batches=2
    )
    rows = [(month(1 + i % 2).replace(day=1 + i), i) for i in range(7)]
    for batch_id, row in enumerate(rows):
        for _ in range(2):
            table.append(
                f"batch-{batch_id}", create_df(spark, "day date, value bigint", [row])
            )

    assert_same_rows(table.read(), rows)
    assert_same_rows(table.read(without_batch="batch-6"), rows[:6])
    assert len({Path(path).parent.parent for path in table.read().inputFiles()}) == 3
    filtered_df = table.read([rows[1][0], rows[5][0]])
    assert_same_rows(filtered_df, [rows[1], rows[5]])
    assert {Path(path).parent.name for path in filtered_df.inputFiles()} == {
        "month=2024-02-01"
    }


@pytest.mark.parametrize("name", ["../outside", "/outside", "a/../../outside"])
def test_folder_writer_rejects_path_traversal(tmp_path, name):
    with pytest.raises(ValueError, match="inside the output folder"):
        FolderWriter(tmp_path.as_uri()).put(name, b"")
