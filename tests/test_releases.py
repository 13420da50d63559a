"""Tests for atomic multi-table publishing and storage cleanup."""

from __future__ import annotations

import shutil
import time
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from logloom.schemas import Table
from logloom.sources import filesystem
from logloom.sources.releases import TableSet
from logloom.sources.scratch import materialize, scratch_folder, scratch_scope
from tests.helpers import make_df

NUMBERS = Table("numbers", "part string, n int", partition="part")
NOTES = Table("notes", "note string")


def read_numbers(tables: TableSet) -> list[int]:
    return sorted(row.n for row in tables.read(NUMBERS).collect())


def on_disk(location: str) -> Path:
    return Path(filesystem.resolve(location)[1])


@pytest.fixture
def tables(spark, tmp_path) -> TableSet:
    tables = TableSet(spark, tmp_path / "my [first] tables")
    tables.append(NUMBERS, make_df(spark, NUMBERS.schema, [("a", 1), ("b", 2)]))
    tables.publish()
    return tables


def test_unwritten_table_reads_as_empty_with_schema(tables):
    assert (
        tables.read(NOTES).dtypes == [("note", "string")]
        and tables.read(NOTES).isEmpty()
    )


def test_publish_is_atomic_across_tables(spark, tables):
    tables.replace(
        NUMBERS, tables.read(NUMBERS, ["a"]).selectExpr("part", "n + 10 AS n"), ["a"]
    )
    tables.append(NOTES, make_df(spark, NOTES.schema, [("changed",)]))
    reader = TableSet(spark, tables.root)
    assert read_numbers(tables) == [2, 11]
    assert (read_numbers(reader), reader.read(NOTES).count()) == ([1, 2], 0)

    tables.publish()
    reader.refresh()
    assert (read_numbers(reader), reader.read(NOTES).count()) == ([2, 11], 1)


def test_changes_roll_back_on_error(tables):
    with pytest.raises(ZeroDivisionError), tables.changes():
        tables.drop(NUMBERS)
        tables.progress["share"] = 1 / 0
    assert (read_numbers(tables), tables.release) == ([1, 2], 1)


def test_prunes_old_releases_and_ignores_incomplete_ones(spark, tables):
    for _ in range(5):
        tables.publish()
    releases_dir = on_disk(tables.root) / "_releases"
    assert len(list(releases_dir.iterdir())) == 2
    (releases_dir / "0000000007-stopped").mkdir()
    assert TableSet(spark, tables.root).release == 6


def test_stale_writer_cannot_publish(spark, tables):
    stale_writer = TableSet(spark, tables.root)
    tables.publish()
    stale_writer.drop(NUMBERS)
    with pytest.raises(RuntimeError, match="Another writer"):
        stale_writer.publish()
    assert read_numbers(TableSet(spark, tables.root)) == [1, 2]


def test_second_writer_fails_when_both_pass_staleness_check(spark, tables, monkeypatch):
    second_writer = TableSet(spark, tables.root)
    monkeypatch.setattr(second_writer, "is_outdated", lambda: bool(tables.publish()))
    second_writer.drop(NUMBERS)
    with pytest.raises(RuntimeError, match="Another writer"):
        second_writer.publish()
    assert read_numbers(TableSet(spark, tables.root)) == [1, 2]


def test_retains_obsolete_folders_until_reader_grace_period_expires(
    spark, tables, monkeypatch
):
    reader = TableSet(spark, tables.root)
    reader.expect_readers(timedelta(minutes=5))
    tables.drop(NUMBERS)
    tables.publish()
    tables.publish()
    assert read_numbers(reader) == [1, 2]

    after_grace_period = time.monotonic() + 301
    monkeypatch.setattr(time, "monotonic", lambda: after_grace_period)
    tables.publish()
    assert not list(on_disk(tables.root).rglob("write=*"))


def test_removes_dropped_and_unpublished_folders_owned_by_current_run(spark, tables):
    TableSet(spark, tables.root).append(
        NUMBERS, make_df(spark, NUMBERS.schema, [("c", 3)])
    )
    tables.drop(NUMBERS, ["a"])
    tables.publish()
    assert [path.name for path in on_disk(tables.root).rglob("part=*")] == ["part=b"]
    assert tables.obsolete_folders() == []


def test_obsolete_folders_from_other_runs_are_listed_but_not_removed(
    spark, tables, tmp_path
):
    tables.append(NOTES, make_df(spark, NOTES.schema, [("never published",)]))
    inherited = TableSet(
        spark, shutil.copytree(on_disk(tables.root), tmp_path / "inherited")
    )
    inherited.drop(NUMBERS, ["a"])
    inherited.publish()

    assert read_numbers(inherited) == [2]
    unpublished_dir, dropped_dir = map(on_disk, inherited.obsolete_folders())
    assert (unpublished_dir.parent.name, dropped_dir.name) == ("notes", "part=a")
    assert unpublished_dir.exists() and dropped_dir.exists()
    assert (
        not filesystem.remove_if_owned(inherited.root)
        and on_disk(inherited.root).exists()
    )


def test_scratch_folder_uses_checkpoint_dir_and_is_removed_on_scope_exit(spark):
    with scratch_scope():
        folder = on_disk(scratch_folder(spark, "test"))
        assert (
            folder.parent == Path(spark.conf.get("spark.checkpoint.dir"))
            and folder.exists()
        )
        assert materialize(spark.range(3).filter("id > 5"), "none").count() == 0
    assert not folder.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "test")
