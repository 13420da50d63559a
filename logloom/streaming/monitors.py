"""Streaming aggregations over log messages.

Log files can arrive days late and some clocks are off by years, so a watermark would either drop
valid late rows or be advanced past all of them by one bad timestamp. Aggregates are instead stored
in tables partitioned by date or host hash, and each micro-batch rewrites only affected partitions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.analytics.errors import filter_errors
from logloom.functions.priority import ERROR_SEVERITIES
from logloom.functions.times import utc_day
from logloom.operators.counts import compute_daily_counts
from logloom.operators.dictionaries import with_name
from logloom.operators.ledger import select_pending_rows
from logloom.schemas import Table
from logloom.sources.releases import TableSet
from logloom.streaming.sinks import merge_partitions, create_idempotent_writer, start

LIVE_COUNTS = Table(
    "live_counts",
    "msg_date date, host string, app string, msg_count bigint",
    partition="msg_date",
)
ERROR_WINDOWS = Table(
    "error_windows",
    "host string, window_start timestamp_ntz, error_count bigint, first_error_on timestamp_ntz, "
    "msg_date date",
    partition="msg_date",
)
ERROR_ALERTS = Table("error_alerts", ERROR_WINDOWS.schema, partition="msg_date")
HOST_STATUS = Table(
    "host_status",
    "host string, msg_count bigint, error_count bigint, first_seen timestamp_ntz, "
    "last_seen timestamp_ntz, last_error_on timestamp_ntz, last_error_msg string, bucket int",
    partition="bucket",
)
HOST_BUCKETS = 32


def count_daily(
    staged_df: DataFrame,
    ledger_df: DataFrame,
    tables: TableSet,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Update `LIVE_COUNTS` from a stream of staged rows, counting only rows from pending files."""

    def aggregate_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("msg_date", "host", "app").agg(
            F.sum("msg_count").alias("msg_count")
        )

    def process_batch(batch_df: DataFrame) -> None:
        counts_df = compute_daily_counts(
            select_pending_rows(batch_df, ledger_df), "host", "app"
        )
        merge_partitions(tables, LIVE_COUNTS, counts_df, aggregate_counts)

    input_df = staged_df.select("file_hash", "created_on", "host", "app")
    return start(
        create_idempotent_writer(input_df, tables, process_batch),
        checkpoint,
        trigger_interval,
    )


def alert_on_errors(
    messages_df: DataFrame,
    hosts_df: DataFrame,
    severities_df: DataFrame,
    tables: TableSet,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
    min_errors: int = 5,
    window: str = "10 minutes",
    slide: str = "5 minutes",
) -> StreamingQuery:
    """Maintain one `ERROR_ALERTS` row per host and sliding window with at least ``min_errors``.

    `ERROR_WINDOWS` also keeps windows below the threshold, since late data may push them over it.
    """

    def aggregate_windows(df: DataFrame) -> DataFrame:
        return df.groupBy("host", "window_start", "msg_date").agg(
            F.sum("error_count").alias("error_count"),
            F.min("first_error_on").alias("first_error_on"),
        )

    def process_batch(batch_df: DataFrame) -> None:
        window_start = F.window("created_on", window, slide)["start"].alias(
            "window_start"
        )
        counts_df = (
            filter_errors(batch_df, severities_df)
            .groupBy("id_host", window_start)
            .agg(
                F.count("*").alias("error_count"),
                F.min("created_on").alias("first_error_on"),
            )
            .withColumn("msg_date", utc_day("window_start"))
        )
        affected_dates = merge_partitions(
            tables,
            ERROR_WINDOWS,
            with_name(counts_df, "host", hosts_df),
            aggregate_windows,
        )
        alerts_df = tables.read(ERROR_WINDOWS, affected_dates).filter(
            F.col("error_count") >= min_errors
        )
        tables.replace(ERROR_ALERTS, alerts_df, affected_dates)

    input_df = messages_df.select("id_host", "id_severity", "created_on")
    return start(
        create_idempotent_writer(input_df, tables, process_batch),
        checkpoint,
        trigger_interval,
    )


def track_hosts(
    staged_df: DataFrame,
    tables: TableSet,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Maintain each host's last-seen time and latest error in `HOST_STATUS`.

    The result is independent of the order in which staged rows arrive.
    """

    def aggregate_statuses(df: DataFrame) -> DataFrame:
        last_error = F.max(F.struct("last_error_on", "last_error_msg"))
        return df.groupBy("host", "bucket").agg(
            F.sum("msg_count").alias("msg_count"),
            F.sum("error_count").alias("error_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            last_error["last_error_on"].alias("last_error_on"),
            last_error["last_error_msg"].alias("last_error_msg"),
        )

    def process_batch(batch_df: DataFrame) -> None:
        merge_partitions(
            tables,
            HOST_STATUS,
            aggregate_statuses(_to_host_statuses(batch_df)),
            aggregate_statuses,
        )

    input_df = staged_df.select("host", "severity", "created_on", "msg")
    return start(
        create_idempotent_writer(input_df, tables, process_batch),
        checkpoint,
        trigger_interval,
    )


def _to_host_statuses(staged_df: DataFrame) -> DataFrame:
    """Map each message to a single-message host status row, ready for aggregation."""
    is_error = F.col("severity").isin(*ERROR_SEVERITIES)
    event_time = F.col("created_on")
    return staged_df.withColumns(
        {
            "msg_count": F.lit(1),
            "error_count": is_error.cast("int"),
            "first_seen": event_time,
            "last_seen": event_time,
            "last_error_on": F.when(is_error, event_time),
            "last_error_msg": F.when(is_error, F.col("msg")),
            "bucket": F.pmod(F.xxhash64("host"), F.lit(HOST_BUCKETS)),
        }
    )
