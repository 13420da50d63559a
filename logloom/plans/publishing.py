"""Publish a staged batch to the star schema."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.times import utc_now
from logloom.operators import ledger
from logloom.operators.counts import compute_daily_counts, merge_daily_counts
from logloom.operators.dictionaries import (
    encode_counts,
    encode_messages,
    get_entries_added_after,
    resolve_name_ids,
)
from logloom.operators.ids import generate_id, reserved_id
from logloom.operators.integrity import require_parents
from logloom.operators.retention import RetentionWindow, drop_expired_rows
from logloom.schemas import (
    COUNTS,
    DICTIONARIES,
    LEDGER,
    MESSAGES,
    NAMES,
    NUMBERED_STAGING,
    STAGING,
)
from logloom.session import run_concurrently
from logloom.settings import DEFAULT_DAYS_TO_KEEP
from logloom.sources.releases import rebalance_for_write
from logloom.sources.scratch import materialize, scratch_folder, scratch_scope
from logloom.sources.store import Store

# The ledger is partitioned by is_complete, so a batch never rewrites completed entries.
PENDING = ["false"]


def load_staging(
    store: Store, staged_lines: DataFrame, now: datetime | None = None
) -> None:
    """Start a batch by registering new files in the ledger and loading their lines into staging.

    Pending entries and staged rows from an unfinished batch are discarded. Call `complete_import`
    to finish the batch.
    """
    with scratch_scope(), store.changes():
        files = staged_lines.groupBy("file_path", "file_hash").agg(
            F.expr("min(line_no) - 1 AS skipped"),
            F.expr("max(line_no) - min(line_no) + 1 AS span"),
        )
        new_files = ledger.select_new_files(
            files, ledger.purge_incomplete(store.ledger)
        )
        first_row_no = generate_id(["file_path"], after=0, reserve=F.col("span"))
        new_files = materialize(
            new_files.withColumn("first_row_no", first_row_no), "unseen"
        )

        entry_id = generate_id(["file_path"], store.last_id("file"))
        entries = ledger.build_ledger_entries(new_files, entry_id, now or utc_now())
        entries = store.read(LEDGER, store.replace(LEDGER, entries, PENDING))
        row_no = reserved_id(F.col("first_row_no"), F.col("line_no") - F.col("skipped"))
        rows = staged_lines.join(new_files, ["file_path", "file_hash"]).withColumn(
            "row_no", row_no
        )
        store.replace(NUMBERED_STAGING, rows)
        store.note_ids({LEDGER: entries})


def complete_import(
    store: Store,
    days_to_keep: int = DEFAULT_DAYS_TO_KEEP,
    now: datetime | None = None,
    audit: Callable[[], object] | None = None,
) -> None:
    """Atomically publish and truncate the store's staging table.

    Only rows from pending files within the retention window are loaded. The operation is
    idempotent. ``audit`` runs after all writes but before the commit; if it raises, nothing is
    published.
    """
    with scratch_scope(), store.changes():
        staged = store.read(NUMBERED_STAGING)
        pending = store.read(LEDGER, PENDING)
        # One scan feeds retention, the ledger, dictionaries and counts; a second writes messages.
        staged_counts = materialize(
            compute_daily_counts(staged, "file_hash", *DICTIONARIES), "staged-totals"
        )
        retention = RetentionWindow.of(
            store.days.union(staged_counts.select("msg_date")), days_to_keep
        )
        drop_expired_days(store, retention)
        store.drop(STAGING)

        batch_counts = ledger.select_pending_rows(
            staged_counts.filter(retention.keeps(F.col("msg_date"))), pending
        )
        batch_rows = ledger.select_pending_rows(
            drop_expired_rows(staged, retention), pending
        )
        batch_rows = batch_rows.withColumn(
            "id", F.col("row_no") + store.last_id("message")
        )
        # Pending files can already have messages only in adopted tables; otherwise skip the scan.
        all_files_new = pending.filter(
            F.col("id") <= store.last_id("loaded_file")
        ).isEmpty()
        existing_messages = (
            MESSAGES.empty(store.spark) if all_files_new else store.messages
        )
        entries = ledger.mark_complete(
            pending, batch_counts, existing_messages, now or utc_now()
        )
        add_batch(store, batch_rows, entries, batch_counts)
        if audit:
            audit()


def discard_unfinished_batch(store: Store) -> None:
    """Drop the staged rows and pending ledger entries left by an earlier batch."""
    store.drop(STAGING)
    store.drop(LEDGER, PENDING)


def drop_expired_days(store: Store, retention: RetentionWindow) -> set[str]:
    """Drop message partitions outside the retention window, keeping their daily counts."""
    expired = retention.expired(store.partitions(MESSAGES))
    store.drop(MESSAGES, expired)
    return expired


def add_batch(
    store: Store,
    admitted: DataFrame,
    entries: DataFrame,
    counted: DataFrame | None = None,
) -> None:
    """Write a batch to dictionaries, messages, counts and ledger, and check its foreign keys.

    The cost scales with the batch and the count rows for its days, not with the stored messages.

    Args:
        admitted: The staged rows to store, each with its ``id`` and ``id_file``.
        entries: The batch's ledger entries, which replace all pending entries.
        counted: The result of `compute_daily_counts` for ``admitted``, grouped by all dictionary
            columns. Computed if omitted.
    """
    spark = store.spark
    counted = (
        compute_daily_counts(admitted, *DICTIONARIES) if counted is None else counted
    )
    batch_counts, entries = run_concurrently(
        spark,
        lambda: materialize(counted, "sources"),
        lambda: store.read(
            LEDGER, store.replace(LEDGER, rebalance_for_write(LEDGER, entries), PENDING)
        ),
    )
    days, last_file_id = (
        batch_counts.select(F.col("msg_date").cast("string"))
        .unionByName(entries.select("id"), allowMissingColumns=True)
        .agg(F.collect_set("msg_date"), F.max("id"))
        .first()
    )
    store.raise_last_ids({"file": last_file_id})
    if not days:
        return

    last_ids = {kind: store.last_id(kind) for kind in DICTIONARIES}
    # The batch's names may be small enough to broadcast even when the full dictionaries are not.
    batch_store = Store(spark, scratch_folder(spark, "batch-names"))
    batch_store.append(NAMES, resolve_name_ids(batch_counts, store.names, last_ids))
    dictionaries = batch_store.dictionaries
    written, merged_counts, _ = run_concurrently(
        spark,
        lambda: store.copy_in(
            MESSAGES, encode_messages(admitted, dictionaries, unique=True)
        ),
        lambda: _merge_daily_counts(
            store, encode_counts(batch_counts, dictionaries, unique=True), set(days)
        ),
        lambda: store.append(
            NAMES, get_entries_added_after(batch_store.names, last_ids)
        ),
    )

    new_counts = merged_counts.filter(F.col("id") > store.last_id("count"))
    max_ids = require_parents(
        store.read(MESSAGES, written), new_counts, entries, store.names
    )
    # Every new dictionary entry is referenced by a new message, so these maxima cover its id.
    max_id_keys = {
        "message": MESSAGES.name,
        "count": COUNTS.name,
        "loaded_file": "id_file",
    }
    max_id_keys |= {kind: f"id_{kind}" for kind in DICTIONARIES}
    store.raise_last_ids({kind: max_ids[key] for kind, key in max_id_keys.items()})


def _merge_daily_counts(
    store: Store, batch_counts: DataFrame, days: Collection[str]
) -> DataFrame:
    """Upsert the batch's counts into the partitions for ``days`` and read those partitions back."""
    merged = merge_daily_counts(
        store.read(COUNTS, days), batch_counts, store.last_id("count")
    )
    store.replace(COUNTS, rebalance_for_write(COUNTS, merged), days)
    return store.read(COUNTS, days)
