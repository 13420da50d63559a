"""Atomic multi-table commits for Parquet tables.

Each write goes to a new folder, ``<table>/write=<id>/<partition>=<value>``, and never modifies
existing data. A release is a small JSON manifest that lists the folders making up each table.
Readers use the latest release, so writing the manifest atomically publishes any number of appends
and dropped partitions, and a job that fails before then leaves no visible changes.
Only one writer at a time is supported.
"""

from __future__ import annotations

import json
import logging
import time
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from logloom.schemas import Table
from logloom.sources import filesystem

log = logging.getLogger(__name__)

READER_GRACE_PERIOD = timedelta(minutes=30)
_RELEASE_FILE = "release.json"


@dataclass
class _ReaderState:
    """Per-process retention state and publish callbacks for the readers of one root folder.

    Attributes:
        retired: Folders that are no longer published, mapped to their earliest deletion time.
    """

    grace: timedelta = timedelta(0)
    retired: dict[str, float] = field(default_factory=dict)
    callbacks: list[Callable[[], None]] = field(default_factory=list)


_reader_states: dict[str, _ReaderState] = defaultdict(_ReaderState)


def rebalance_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance rows so large partitions span many tasks and small ones produce a single file."""
    return table.conform(df).hint("rebalance", *filter(None, [table.partition]))


def partition_of(folder: str) -> str:
    """Return the partition value of a `TableSet.folders` entry; empty if unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]


class TableSet:
    """The tables under one root folder, pinned to the latest release at the time of opening.

    `append` and `drop` are visible to this instance immediately, and to others after `publish`.
    A ``partition_filter`` restricts a method to the given partition values or `folders`.

    Attributes:
        release: The release number, or 0 if nothing has been published yet.
        progress: Metadata committed along with the tables, such as the last assigned id.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = filesystem.qualify(spark, root)
        self._releases = f"{self.root}/_releases"
        self.refresh()

    def refresh(self) -> None:
        """Load the latest release, discarding unpublished changes."""
        self.release, manifest_path = self._newest_release()
        manifest = (
            json.loads(filesystem.read_bytes(manifest_path)) if manifest_path else {}
        )
        self._folders: dict[str, list[str]] = defaultdict(
            list, manifest.get("folders", {})
        )
        self._dropped: list[str] = []
        self.progress: dict[str, Any] = manifest.get("progress", {})

    @contextmanager
    def changes(self) -> Iterator[None]:
        """Run a transaction on the latest release: publish on success, roll back on error."""
        self.refresh()
        try:
            yield
            self.publish()
        except BaseException:
            self.refresh()
            raise

    def read(
        self, table: Table, partition_filter: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table. Return an empty DataFrame if it has never been written."""
        base_path = f"{self.root}/{table.name}"
        paths = [
            filesystem.escape_globs(f"{base_path}/{f}")
            for f in self.folders(table, partition_filter)
        ]
        if not paths:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.schema).option("basePath", base_path)
        return reader.parquet(*paths).selectExpr(*table.columns)

    def folders(
        self, table: Table, partition_filter: Collection[str] | None = None
    ) -> list[str]:
        folders = self._folders[table.name]
        return [
            f
            for f in folders
            if partition_filter is None
            or f in partition_filter
            or partition_of(f) in partition_filter
        ]

    def partitions(self, table: Table) -> list[str]:
        return sorted(set(map(partition_of, self.folders(table))))

    def file_sizes(self, table: Table) -> dict[str, list[int]]:
        """Return the data file sizes for each of a table's `folders`, listing them in parallel."""

        def list_file_sizes(folder: str) -> list[int]:
            files = filesystem.list_children(f"{self.root}/{table.name}/{folder}")
            return [file.size for file in files if file.extension == "parquet"]

        with ThreadPoolExecutor() as pool:
            return dict(
                zip(self.folders(table), pool.map(list_file_sizes, self.folders(table)))
            )

    def append(self, table: Table, df: DataFrame) -> set[str]:
        """Append rows to a table and return the new folders, which can be passed to `read`.

        Each task writes one file per table partition in its data; see `rebalance_for_write`.
        """
        partition_cols = [table.partition] if table.partition else []
        df = table.conform(df)
        if table.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *table.sort_by)
        target = filesystem.create_unique_folder(f"{self.root}/{table.name}", "write=w")
        filesystem.write_parquet(df, target, *partition_cols)

        write_dir = target.rpartition("/")[2]
        new_folders = (
            [f"{write_dir}/{p}" for p in filesystem.list_subfolders(target)]
            if partition_cols
            else [write_dir]
        )
        self._folders[table.name] += new_folders
        return set(new_folders)

    def copy_in(self, table: Table, df: DataFrame) -> set[str]:
        """Rebalance the rows with `rebalance_for_write`, then `append` them."""
        return self.append(table, rebalance_for_write(table, df))

    def drop(
        self, table: Table, partition_filter: Collection[str] | None = None
    ) -> None:
        """Drop folders from a table as a metadata-only change, without reading or writing data."""
        dropped = set(self.folders(table, partition_filter))
        self._folders[table.name] = [
            f for f in self._folders[table.name] if f not in dropped
        ]
        self._dropped += [f"{self.root}/{table.name}/{folder}" for folder in dropped]

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partition_filter: Collection[str] | None = None,
    ) -> set[str]:
        """Overwrite with `drop`, then `append`. ``df`` may be derived from the dropped rows."""
        self.drop(table, partition_filter)
        return self.append(table, df)

    def publish(self) -> None:
        """Commit all changes atomically, then delete the folders they made obsolete.

        Only folders written by this process are deleted. Those from earlier processes remain on
        disk, unused, and are listed by `obsolete_folders`. If two writers race, at most one
        succeeds.
        """
        conflict_error = RuntimeError(
            f"Another writer has published to {self.root}; nothing changed"
        )
        if self.is_outdated():
            raise conflict_error
        manifest = json.dumps(
            {"folders": self._folders, "progress": self.progress}, indent=1
        )
        folder = filesystem.create_unique_folder(
            self._releases, f"{self.release + 1:010d}-"
        )
        with filesystem.create_file(
            *filesystem.resolve(f"{folder}/{_RELEASE_FILE}")
        ) as target:
            target.write(manifest.encode())
        concurrent_releases = (
            f
            for version, f in self._all_releases()
            if version > self.release and f != folder
        )
        if any(map(_is_committed, concurrent_releases)):
            filesystem.remove_if_owned(folder)
            raise conflict_error
        self.release += 1

        for callback in list(_reader_states[self.root].callbacks):
            callback()
        self._free_folders()

    def is_outdated(self) -> bool:
        """Return whether a newer release has been published."""
        return self._newest_release()[0] != self.release

    def expect_readers(
        self,
        grace_period: timedelta = READER_GRACE_PERIOD,
        on_publish: Callable[[], None] | None = None,
    ) -> None:
        """Make this process retain replaced folders so that in-flight queries can finish.

        They are deleted by its first `publish` after ``grace_period``. ``on_publish`` is called
        after each release that this process publishes to the same root.
        """
        _reader_states[self.root].grace = grace_period
        _reader_states[self.root].callbacks += [on_publish] if on_publish else []

    def obsolete_folders(self) -> list[str]:
        """Folders that are no part of this release: expired, replaced or never published.

        They may be deleted whenever no writer is running.
        """
        live_folders = {
            f"{self.root}/{t}/{f}"
            for t, folders in self._folders.items()
            for f in folders
        }
        partitions = (
            f"{w}/{p}"
            for w in self._live_writes()
            for p in filesystem.list_subfolders(w)
        )
        return sorted(
            self._unused_folders() + [p for p in partitions if p not in live_folders]
        )

    def _free_folders(self) -> None:
        state = _reader_states[self.root]
        now = time.monotonic()
        expires_at = now + state.grace.total_seconds()
        retired = state.retired | dict.fromkeys(self._dropped, expires_at)
        state.retired, self._dropped = {
            f: expiry for f, expiry in retired.items() if expiry > now
        }, []
        retained = {
            *state.retired,
            *(folder.rpartition("/")[0] for folder in state.retired),
        }
        obsolete = [f for f in (*retired, *self._unused_folders()) if f not in retained]
        unowned = [
            folder for folder in obsolete if not filesystem.remove_if_owned(folder)
        ]
        if unowned:
            log.info(
                "%d folders of earlier runs in %s are obsolete", len(unowned), self.root
            )

    def _live_writes(self) -> set[str]:
        return {
            f"{self.root}/{table}/{folder.partition('/')[0]}"
            for table, folders in self._folders.items()
            for folder in folders
        }

    def _unused_folders(self) -> list[str]:
        """Return unreferenced write folders, and releases too old for a reader to be opening."""
        write_dirs = {
            f"{self.root}/{table}/{write_dir}"
            for table in filesystem.list_subfolders(self.root)
            for write_dir in filesystem.list_subfolders(f"{self.root}/{table}")
            if write_dir.startswith("write=")
        }
        old_releases = [
            folder
            for version, folder in self._all_releases()
            if version < self.release - 1
        ]
        return sorted(write_dirs - self._live_writes()) + old_releases

    def _all_releases(self) -> list[tuple[int, str]]:
        names = filesystem.list_subfolders(self._releases)
        return [
            (int(name.partition("-")[0]), f"{self._releases}/{name}") for name in names
        ]

    def _newest_release(self) -> tuple[int, str | None]:
        """Return the latest release number and manifest path, skipping incomplete commits."""
        for version, folder in reversed(self._all_releases()):
            if _is_committed(folder):
                return version, f"{folder}/{_RELEASE_FILE}"
        return 0, None


def _is_committed(release_folder: str) -> bool:
    return any(
        file.base_name == _RELEASE_FILE
        for file in filesystem.list_children(release_folder)
    )
