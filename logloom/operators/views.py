"""Denormalized views of the store, with ids resolved to names."""

from __future__ import annotations

from datetime import datetime, timedelta
from threading import Lock, Thread
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.times import timestamp, utc_day
from logloom.operators.counts import join_counts_with_stored_rows
from logloom.operators.dictionaries import decode
from logloom.schemas import COUNTS, LEDGER, MESSAGES
from logloom.sources.store import StarSchema, Store

MESSAGE_VIEW = "v_syslog_msg"
STATS_VIEW = "v_syslog_msg_stat"
MESSAGE_COLUMNS = (
    "created_on facility severity host app pid msg_id msg payload_type".split()
)

# A session has one set of views, so only its latest registration may refresh them.
_active_registrations: dict[SparkSession, object] = {}
_registration_lock = Lock()


def between(
    messages: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter messages from ``start`` (inclusive) to ``end`` (exclusive); either may be ``None``.

    Spark doesn't derive the date from the timestamp, so both are filtered for partition pruning.
    """
    time, day = F.col("created_on"), F.col("msg_date")
    if start:
        messages = messages.filter(
            (time >= timestamp(start)) & (day >= utc_day(timestamp(start)))
        )
    if end:
        messages = messages.filter(
            (time < timestamp(end)) & (day <= utc_day(timestamp(end)))
        )
    return messages


def message_view(
    star: StarSchema, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return the stored messages with ids resolved to names, optionally within a time range."""
    return decode(between(star.messages, start, end), star.dictionaries).select(
        *MESSAGE_COLUMNS
    )


def messages_with_source(star: StarSchema) -> DataFrame:
    """Return `message_view` with the ``file_path`` that each message was imported from."""
    files = star.ledger.selectExpr("id AS id_file", "file_path")
    decoded = decode(star.messages, star.dictionaries)
    return decoded.join(files, "id_file", "left").select("file_path", *MESSAGE_COLUMNS)


def stats_view(star: StarSchema) -> DataFrame:
    """Return daily counts with host and app names, including days whose messages have expired."""
    decoded = decode(star.counts, {"host": star.hosts, "app": star.apps})
    return decoded.select("id", "host", "app", "msg_date", "msg_count")


def volume_view(star: StarSchema) -> DataFrame:
    """Return the all-time and currently stored message counts per day, host and app."""
    counts = join_counts_with_stored_rows(star.messages, star.counts)
    return (
        decode(counts, {"host": star.hosts, "app": star.apps})
        .groupBy("msg_date", "host", "app")
        .agg(
            F.sum("msg_count").alias("msg_count"),
            F.sum("stored_rows").alias("stored_rows"),
        )
    )


def register_views(
    star: StarSchema, day_column: str = "msg_date", poll: timedelta | None = None
) -> None:
    """Register the message and stats views, and their underlying tables, for ``spark.sql``.

    A store's views are refreshed whenever this process publishes a release. With ``poll``, releases
    from other processes are checked for at that interval. Both views expose the UTC day, and a
    filter on it prunes partitions. ``day_column`` sets its name, e.g. ``date`` for existing SQL.
    """
    spark, registration = star.spark, object()
    with _registration_lock:
        _active_registrations[spark] = registration
        _create_views(star, day_column)
    if not isinstance(star, Store):
        return
    view_store = Store(spark, star.root)

    def refresh_if_outdated() -> bool:
        with _registration_lock:
            if (
                _active_registrations[spark] is registration
                and view_store.is_outdated()
            ):
                view_store.refresh()
                _create_views(view_store, day_column)
            return _active_registrations[spark] is registration

    def poll_for_releases() -> None:
        while refresh_if_outdated():
            sleep(poll.total_seconds())

    view_store.expect_readers(on_publish=refresh_if_outdated)
    if poll:
        Thread(target=poll_for_releases, daemon=True).start()


def _create_views(star: StarSchema, day_column: str) -> None:
    messages = decode(star.messages, star.dictionaries).select(
        *MESSAGE_COLUMNS, "msg_date"
    )
    views = {MESSAGE_VIEW: messages, STATS_VIEW: stats_view(star)}
    views |= {table.name: star.read(table) for table in (MESSAGES, COUNTS, LEDGER)}
    views |= {
        f"syslog_{kind}": dictionary for kind, dictionary in star.dictionaries.items()
    }
    for name, df in views.items():
        df.withColumnRenamed("msg_date", day_column).createOrReplaceTempView(name)
