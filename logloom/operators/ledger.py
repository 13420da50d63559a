"""The file ledger, which prevents a file from being imported twice.

It has one entry per file hash. An entry is pending until its file has produced a message, and
complete from then on. The ledger grows with ingest volume, so only its recent paths are broadcast.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import ascii_lower
from logloom.functions.times import timestamp
from logloom.operators.ids import max_id, generate_id
from logloom.operators.joins import join_lookup
from logloom.schemas import LEDGER

RECENT_FILES_LIMIT = 100


def purge_incomplete(ledger: DataFrame) -> DataFrame:
    """Remove the pending entries left over from earlier batches."""
    return ledger.filter("is_complete")


def get_recent_files(ledger: DataFrame, limit: int = RECENT_FILES_LIMIT) -> DataFrame:
    """Return the complete entries with the highest ids."""
    return purge_incomplete(ledger).orderBy(F.desc("id")).limit(limit)


def flag_known_paths(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``is_known``: whether the path was imported recently, ignoring ASCII case."""
    recent = get_recent_files(ledger).select(
        ascii_lower(F.col("file_path")).alias("known_path")
    )
    same_path = ascii_lower(F.col("file_path")) == F.col("known_path")
    return (
        files.join(F.broadcast(recent.distinct()), same_path, "left")
        .withColumn("is_known", F.col("known_path").isNotNull())
        .drop("known_path")
    )


def skip_known_paths(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Filter out files whose path was imported recently, even if their content has changed."""
    return flag_known_paths(files, ledger).filter("NOT is_known").drop("is_known")


def select_new_files(files: DataFrame, known_files: DataFrame) -> DataFrame:
    """Deduplicate by ``file_hash``, keeping the smallest path, and exclude ``known_files``."""
    other_cols = [
        column for column in files.columns if column not in ("file_hash", "file_path")
    ]
    return (
        files.groupBy("file_hash")
        .agg(F.min(F.struct("file_path", *other_cols)).alias("first"))
        .select("file_hash", "first.*")
        .join(known_files.select("file_hash"), "file_hash", "left_anti")
    )


def build_ledger_entries(
    files: DataFrame,
    entry_id: Column,
    now: datetime,
    is_complete: Column | bool = False,
) -> DataFrame:
    """Build ledger entries for files (``file_path``, ``file_hash``), pending by default."""
    entry_cols = {
        "id": entry_id,
        "is_complete": F.lit(is_complete),
        "inserted_on": timestamp(now),
        "completed_on": F.when(F.lit(is_complete), timestamp(now)),
    }
    return LEDGER.conform(files.withColumns(entry_cols))


def register_files(ledger: DataFrame, files: DataFrame, now: datetime) -> DataFrame:
    """Prepare the ledger for a batch: drop stale pending entries and add new files as pending."""
    complete = purge_incomplete(ledger)
    new_files = select_new_files(files.select("file_path", "file_hash"), complete)
    entries = build_ledger_entries(
        new_files, generate_id(["file_path"], max_id(ledger)), now
    )
    return complete.unionByName(entries)


def select_pending_rows(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the staged rows whose file is pending, with its ``id_file``. Supports streaming.

    Rows of a completed file are dropped here, so a renamed copy creates no duplicates.
    """
    pending = (
        ledger.filter("NOT is_complete")
        .groupBy("file_hash")
        .agg(F.min("id").alias("id_file"))
    )
    return join_lookup(staged, pending, ["file_hash"])


def mark_complete(
    ledger: DataFrame, batch_rows: DataFrame, stored_messages: DataFrame, now: datetime
) -> DataFrame:
    """Mark pending entries that have a message as complete, and add ``admitted_rows``.

    ``admitted_rows`` counts each file's ``batch_rows``. ``stored_messages`` come from earlier
    batches and are read only from the lowest pending id on, so Parquet statistics skip nearly all
    of them.
    """
    min_pending_id = ledger.filter("NOT is_complete").agg(F.min("id")).scalar()
    prior_messages = stored_messages.filter(F.col("id_file") >= min_pending_id)
    file_counts = (
        batch_rows.selectExpr("id_file AS id", "TRUE AS is_new")
        .union(prior_messages.selectExpr("id_file", "FALSE"))
        .groupBy("id")
        .agg(F.count_if("is_new").alias("admitted_rows"))
    )
    newly_complete = ~F.col("is_complete") & F.col("admitted_rows").isNotNull()
    return ledger.join(file_counts, "id", "left").withColumns(
        {
            "is_complete": F.col("is_complete") | newly_complete,
            "completed_on": F.when(newly_complete, timestamp(now)).otherwise(
                F.col("completed_on")
            ),
            "admitted_rows": F.zeroifnull("admitted_rows"),
        }
    )
