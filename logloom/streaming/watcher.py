"""Watch a directory tree for new log files.

A file is assumed to be complete once it exists and is non-empty, as it is after log rotation, and
each path is read once. Spark's built-in file source would skip names that begin with ``_`` or ``.``
and keep every seen path in memory, so the stream here is only a timer. On each trigger, tasks list
the tree as the batch import does, and an anti join against a stored table finds the new paths.
That table is committed together with the results, so stopping never loses or duplicates data.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.files import is_log_file
from logloom.plans.importing import import_files, summarize
from logloom.plans.maintenance import compact_store
from logloom.schemas import FILE_NOTES, Table
from logloom.settings import DEFAULT_PATTERN, ImportSettings
from logloom.sources.log_folder import LogFolder
from logloom.sources.releases import TableSet
from logloom.sources.scratch import materialize, scratch_scope
from logloom.sources.store import Store
from logloom.streaming.sinks import start

log = logging.getLogger(__name__)

# Releases between compactions. A store allows only one writer, so the watcher compacts it itself.
COMPACT_EVERY = 100

ANNOUNCED_FILES = Table(
    "announced_files", "file_path string, size_bytes bigint, file_hash binary"
)


def watch_directory(
    spark: SparkSession,
    folder: str,
    store: str,
    checkpoint: str,
    settings: ImportSettings = ImportSettings(),
    every: timedelta | None = timedelta(minutes=1),
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Import the folder's existing files into the store, then each new file as it arrives.

    Files from a failed batch are picked up again after a restart, as are unreadable files. A
    long-running watcher gives readers a grace period before deleting superseded directories.
    """
    source = LogFolder(spark, folder)
    target = Store(spark, store)
    return watch(source, target, checkpoint, settings, every, files_per_batch)


def watch(
    folder: LogFolder,
    store: Store,
    checkpoint: str,
    settings: ImportSettings,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Like `watch_directory`, but takes an already open folder and store."""

    def import_new_files() -> None:
        store.refresh()
        new_files_df = find_new_files(folder, store.read(FILE_NOTES), settings.pattern)
        for batch_df in _iter_file_batches(new_files_df, files_per_batch):
            report = import_files(
                folder, batch_df, store, settings, retry_refused=False
            )
            if log.isEnabledFor(logging.INFO):
                log.info("Release %d: %s", store.release, summarize(report).collect())
        if store.release >= store.progress.get("compacted_at", 0) + COMPACT_EVERY:
            compact_store(store)
            with store.changes():
                store.progress["compacted_at"] = store.release + 1

    if every is not None:
        store.expect_readers()
    return _run_periodically(folder.spark, import_new_files, checkpoint, every)


def announce_files(
    folder: LogFolder,
    tables: TableSet,
    checkpoint: str,
    pattern: str = DEFAULT_PATTERN,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append each log file to the `ANNOUNCED_FILES` table once, as soon as it is readable."""

    def append_new_files() -> None:
        tables.refresh()
        new_files_df = find_new_files(folder, tables.read(ANNOUNCED_FILES), pattern)
        if not new_files_df.isEmpty():
            with tables.changes():
                readable_df = folder.with_fingerprints(new_files_df).filter(
                    "error IS NULL"
                )
                tables.copy_in(ANNOUNCED_FILES, readable_df)

    return _run_periodically(folder.spark, append_new_files, checkpoint, every)


def find_new_files(
    folder: LogFolder, seen_df: DataFrame, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Return a materialized list of non-empty log files whose ``file_path`` isn't in ``seen_df``."""
    files_df = folder.list_files().filter(
        is_log_file(pattern) & (F.col("size_bytes") > 0)
    )
    return materialize(files_df.join(seen_df, "file_path", "left_anti"), "arrivals")


def _iter_file_batches(files_df: DataFrame, size: int | None) -> Iterator[DataFrame]:
    """Yield batches of at most ``size`` files in path order, or a single batch if it is None."""
    while not files_df.isEmpty():
        if size is None:
            yield files_df
            return
        (last_path,) = (
            files_df.orderBy("file_path").limit(size).agg(F.max("file_path")).first()
        )
        yield files_df.filter(F.col("file_path") <= last_path)
        files_df = files_df.filter(F.col("file_path") > last_path)


def _run_periodically(
    spark: SparkSession,
    work: Callable[[], None],
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            work()

    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start(rate_stream.writeStream.foreachBatch(process_batch), checkpoint, every)
