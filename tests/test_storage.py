"""Tests for materialization, caching, and replace, append and upsert on output tables."""

from types import SimpleNamespace

import pytest
from pyspark import StorageLevel

from tabsmith.sources import versions
from tabsmith.sources.storage import (
    cached,
    materialize,
    get_shared_dir,
    create_small_dataframe,
)
from tabsmith.sources.versions import Table
from tests.compare import assert_same_rows


def pairs(spark, *rows):
    return create_small_dataframe(spark, rows, "k string, v int")


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(pairs(spark, ("a", 1)))
    assert materialized_df.collect() == [("a", 1)]
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialized_df.inputFiles())


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_cached_unpersists_on_exit_unless_already_cached(spark):
    df = spark.range(3)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel != StorageLevel.NONE
    assert df.storageLevel == StorageLevel.NONE


def test_replace_does_not_affect_existing_readers_or_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    first_version_df = Table(spark, tmp_path).replace(pairs(spark, ("a", 1)))
    Table(spark, tmp_path).replace(pairs(spark, ("b", 2)))
    assert Table(spark, tmp_path).read().collect() == [("b", 2)]
    assert first_version_df.collect() == [("a", 1)]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    def write_then_fail(path):
        pairs(spark, ("b", 2)).write.parquet(path)
        raise OSError("lost")

    table = Table(spark, tmp_path)
    with pytest.raises(OSError):
        table.commit(write_then_fail)
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = Table(spark, tmp_path)
    for batch_id, row in [(0, ("a", 1)), (1, ("a", 1)), (1, ("a", 1))]:
        table.append(pairs(spark, row), batch_id)
    assert table.read().count() == 2
    assert table.read(before=1).count() == 1


def test_upsert_keeps_latest_row_per_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "COMPACT_AFTER", 2)
    table, expected = Table(spark, tmp_path), {}
    batches = [[("a", 0), (None, 0)], [(None, 1)], [("b", 2)], [], [("a", 4)]]
    for batch_id in (0, 1, 2, 2, 3, 4):
        table.upsert(pairs(spark, *batches[batch_id]), batch_id, ["k"])
        expected.update(batches[batch_id])
        assert_same_rows(Table(spark, tmp_path).read().collect(), expected.items())
        assert len(table.commits()) <= 2


def test_superseded_lists_only_obsolete_version_dirs(spark, tmp_path):
    appended = Table(spark, tmp_path / "appended")
    replaced = Table(spark, tmp_path / "replaced")
    version_dirs = []
    for batch_id in range(3):
        appended.append(pairs(spark, ("a", batch_id)), batch_id)
        replaced.replace(pairs(spark, ("a", batch_id)))
        version_dirs.append(replaced.latest())
    assert (appended.superseded(), replaced.superseded()) == ([], version_dirs[:1])
