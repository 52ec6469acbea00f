"""Tests for commit logs, table stores, keyed tables and scratch storage."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tests import shop
from tests.support import make_df, collect_sorted_rows
from tillhouse.sources.commits import CommitLog
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    create_scratch_folder,
)
from tillhouse.sources.table_store import TableStore


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_commit_log_rejects_conflicting_commit(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    log.append({"writer": "first"}, after=None)
    with pytest.raises(FileExistsError):
        log.append({"writer": "second"}, after=None)
    assert [entry["writer"] for entry in log.newest_first()] == ["first"]


def test_commit_log_finds_latest_entry_after_each_append(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path / "new"))
    for commit_number in range(1, 20):
        log.append({}, after=log.latest())
        assert log.latest() == {"commit": commit_number}


def test_failed_transaction_leaves_tables_unchanged(spark, store):
    with store.transaction("first") as txn:
        txn.replace("a", spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.transaction("second") as txn:
        txn.replace("a", spark.range(2))
        txn.append("b", spark.range(3))
        raise KeyboardInterrupt
    assert store.current().names() == ["a"]
    assert store.current().read("a").count() == 1


def test_table_supports_self_overwrite_and_restore(spark, store):
    with store.transaction("first") as txn:
        txn.replace("a", spark.range(1))
    with store.transaction("second") as txn:
        txn.replace("a", txn.read("a").withColumn("id", col("id") + 1))
    assert collect_sorted_rows(store.current().read("a")) == [(1,)]
    store.restore("first")
    assert collect_sorted_rows(store.current().read("a")) == [(0,)]
    assert collect_sorted_rows(store.as_of("second").read("a")) == [(1,)]


def test_only_folders_unreferenced_by_retained_commits_are_deletable(spark, store):
    for label in ("first", "second", "third"):
        with store.transaction(label) as txn:
            txn.replace("replaced", spark.range(1))
            txn.append("appended", spark.range(1))
    store.restore("first")
    assert store.expendable_folders(keep_commits=2) == store.as_of("second").folders(
        "replaced"
    )


def test_compaction_limits_folder_count_and_preserves_rows(spark, store):
    for batch_id in range(9):
        with store.transaction(str(batch_id)) as txn:
            txn.append("t", spark.range(2))
            txn.compact("t", max_folders=3)
    assert len(store.current().folders("t")) <= 3
    assert collect_sorted_rows(store.current().read("t")) == [(0,)] * 9 + [(1,)] * 9


def test_append_adds_column_without_rewriting_files_and_rejects_type_change(
    spark, store
):
    with store.transaction("first") as txn:
        txn.append("t", make_df(spark, "a string, b string", [("a1", "b1")]))
    mtimes_before = shop.get_file_mtimes(store.root)
    with store.transaction("second") as txn:
        txn.append("t", make_df(spark, "c string, a string", [("c2", "a2")]))
        with pytest.raises(TypeError, match="stored as string"):
            txn.append("t", make_df(spark, "a int", [(3,)]))
    assert collect_sorted_rows(store.current().read("t")) == [
        ("a1", "b1", None),
        ("a2", None, "c2"),
    ]
    assert mtimes_before.items() < shop.get_file_mtimes(store.root).items()


@pytest.mark.parametrize(
    "base_rows", [0, 50_000], ids=["into the base", "into one folder"]
)
def test_compaction_preserves_upserts(spark, store, base_rows):
    table = KeyedTable("t", ("key",), "key int, value int", max_folders=3)
    rng, expected = Random(5), {}
    batches = [dict.fromkeys(range(base_rows), -1)]
    batches += [
        dict.fromkeys(rng.sample([None, *range(8)], 4), value) for value in range(7)
    ]
    for batch_id, batch in enumerate(batches):
        with store.transaction(str(batch_id)) as txn:
            table.upsert(txn, make_df(spark, table.schema, list(batch.items())))
        expected |= batch

    stored_rows = collect_sorted_rows(table.read(store.current()))
    assert len(stored_rows) == len(expected) and dict(stored_rows) == expected
    folders = store.current().folders("t")
    assert len(folders) <= 3
    assert (folders[0] == store.as_of("0").folders("t")[0]) == (base_rows > 0)


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    if spark.conf.get(CHECKPOINT_DIR_SETTING, None) is None:
        spark.sparkContext.setCheckpointDir(str(tmp_path))
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_SETTING, str(tmp_path)))
    assert all(
        str(checkpoint_dir) in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_create_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=fake_context), "test"
        )
