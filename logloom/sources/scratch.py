"""Intermediate tables in the cluster's shared checkpoint folder.

Results reused by several steps are written as Parquet rather than cached. They survive executor
loss, readers benefit from column pruning, and Spark has accurate size statistics, so it broadcasts
them in joins only when they are small and shuffles them otherwise.
"""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from logloom.sources import filesystem

_process_scoped_folders: list[str] = []
_current_scope: ContextVar[list[str]] = ContextVar(
    "scratch_scope", default=_process_scoped_folders
)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is deleted when the enclosing `scratch_scope` or process ends."""
    folder = filesystem.create_unique_folder(_get_shared_root(spark), f"{label}-")
    _current_scope.get().append(folder)
    return folder


def materialize(rows: DataFrame, label: str, **write_options: str) -> DataFrame:
    """Write the rows to a scratch table and read them back, truncating their lineage."""
    return materialize_in(
        scratch_folder(rows.sparkSession, label), rows, **write_options
    )


def materialize_in(folder: str, rows: DataFrame, **write_options: str) -> DataFrame:
    """Append to an existing `scratch_folder`, e.g. from an outer scope, and return all its rows."""
    filesystem.write_parquet(rows, folder, **write_options)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        filesystem.escape_globs(folder)
    )


class RollingMaterializer:
    """A `materialize` for loops: each call deletes the table written by the previous call."""

    def __init__(self, label: str) -> None:
        self._label, self._folder = label, None

    def __call__(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, scratch_folder(
            rows.sparkSession, self._label
        )
        materialized_df = materialize_in(self._folder, rows)
        if previous_folder:
            filesystem.remove_if_owned(previous_folder)
        return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit. For long-running processes."""
    folders: list[str] = []
    token = _current_scope.set(folders)
    try:
        yield
    finally:
        _current_scope.reset(token)
        _remove_folders(folders)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return filesystem.qualify(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    root = filesystem.create_unique_folder(
        f"file://{tempfile.gettempdir()}", "logloom-"
    )
    _process_scoped_folders.append(root)
    sc.setCheckpointDir(root)
    return root


def _remove_folders(folders: list[str]) -> None:
    for folder in reversed(folders):
        filesystem.remove_if_owned(folder)


atexit.register(_remove_folders, _process_scoped_folders)
