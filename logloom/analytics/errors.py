"""Per-host health metrics: errors, incidents, restarts and logging gaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.priority import ERROR_SEVERITIES, severity_code, severity_name
from logloom.functions.times import (
    interval,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from logloom.operators.counts import with_grand_total
from logloom.operators.dictionaries import decode, with_name
from logloom.operators.ordered import OrderedRows
from logloom.sources.scratch import materialize

HOUR = timedelta(hours=1)


def filter_errors(messages: DataFrame, severities: DataFrame) -> DataFrame:
    """Return messages of severity ``err`` or worse, with the ``severity`` name added."""
    return with_name(
        messages, "severity", severities.filter(F.col("name").isin(*ERROR_SEVERITIES))
    )


def flag_errors(df: DataFrame, severities: DataFrame) -> DataFrame:
    """Add an ``is_error`` column, which is false when the severity has no name."""
    is_error = F.coalesce(F.col("severity").isin(*ERROR_SEVERITIES), F.lit(False))
    return with_name(df, "severity", severities, "left").withColumn(
        "is_error", is_error
    )


def compute_severity_breakdown(
    messages: DataFrame, facilities: DataFrame, severities: DataFrame
) -> DataFrame:
    """Count messages and distinct hosts by facility and severity; a null name marks a subtotal."""
    host_counts = messages.groupBy("id_facility", "id_severity", "id_host").agg(
        F.count("*").alias("msg_count"),
        F.min("created_on").alias("first_on"),
        F.max("created_on").alias("last_on"),
    )
    decoded = decode(host_counts, {"facility": facilities, "severity": severities})
    breakdown = decoded.cube("facility", "severity").agg(
        F.sum("msg_count").alias("msg_count"),
        F.count_distinct("id_host").alias("host_count"),
        F.min("first_on").alias("first_on"),
        F.max("last_on").alias("last_on"),
    )
    return with_grand_total(
        breakdown, ["facility", "severity"], ["msg_count", "host_count"]
    )


def compute_hourly_error_rate(
    messages: DataFrame, hosts: DataFrame, severities: DataFrame
) -> DataFrame:
    """Return hourly message and error counts per host, with a rolling 24-hour error rate."""
    hourly_counts = (
        flag_errors(messages, severities)
        .groupBy("id_host", time_bucket_index(F.col("created_on"), HOUR).alias("hour"))
        .agg(
            F.count("*").alias("msg_count"), F.count_if("is_error").alias("error_count")
        )
    )
    window_24h = Window.partitionBy("host").orderBy("hour").rangeBetween(-23, 0)
    error_rate = F.sum("error_count").over(window_24h) / F.sum("msg_count").over(
        window_24h
    )
    return (
        with_name(hourly_counts, "host", hosts)
        .repartition("host")
        .groupBy("host", "hour")
        .agg(
            F.sum("msg_count").alias("msg_count"),
            F.sum("error_count").alias("error_count"),
        )
        .select(
            "host",
            time_bucket_start(F.col("hour"), HOUR).alias("hour_start"),
            "msg_count",
            "error_count",
            error_rate.alias("error_share_24h"),
        )
    )


def sessionize_errors(
    messages: DataFrame,
    hosts: DataFrame,
    severities: DataFrame,
    session_gap: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Group each host's errors into incidents separated by more than ``session_gap``.

    Errors are pre-aggregated into time buckets of that size, since a bucket can't span incidents.
    """
    buckets = (
        filter_errors(messages, severities)
        .groupBy("id_host", time_bucket_index(F.col("created_on"), session_gap))
        .agg(
            F.min(F.struct("created_on", "id", "msg")).alias("first"),
            F.max("created_on").alias("last_on"),
            F.count("*").alias("error_count"),
            F.collect_set("id_app").alias("apps"),
            F.min(severity_code(F.col("severity"))).alias("worst"),
        )
    )
    host_window = Window.partitionBy("host").orderBy("first.created_on", "first.id")
    prev_end = F.max("last_on").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_incident = F.coalesce(
        F.col("first.created_on") - prev_end > interval(session_gap), F.lit(True)
    )
    return (
        with_name(buckets, "host", hosts)
        .withColumn("start", F.when(is_new_incident, F.col("first.created_on")))
        .withColumn("started_on", F.max("start").over(host_window))
        .select("*", F.posexplode_outer("apps").alias("app_no", "id_app"))
        .groupBy("host", "started_on")
        .agg(
            F.max("last_on").alias("ended_on"),
            F.expr("sum(IF(app_no > 0, 0, error_count))").alias("error_count"),
            F.count_distinct("id_app").alias("app_count"),
            severity_name(F.min("worst")).alias("worst_severity"),
            F.min("first")["msg"].alias("first_msg"),
        )
    )


def count_process_restarts(
    messages: DataFrame,
    hosts: DataFrame,
    apps: DataFrame,
    rapid_threshold: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Count restarts (PID changes) and rapid restarts per host, app and day.

    A restart is rapid if it occurs within ``rapid_threshold`` of the previous one. In a time bucket
    of that size every restart after the first is rapid, so only the first needs to be compared with
    the previous bucket.
    """
    decoded = with_name(with_name(messages, "host", hosts), "app", apps).filter(
        "pid IS NOT NULL"
    )
    events = decoded.select("host", "app", "created_on", "id", "msg_date", "pid")
    buckets = (
        OrderedRows(events, ["host", "app"], ["created_on", "id"])
        .with_neighbours(lambda w: {"previous_pid": F.lag("pid").over(w)})
        .filter("pid != previous_pid")
        .groupBy(
            "host",
            "app",
            "msg_date",
            time_bucket_index(F.col("created_on"), rapid_threshold),
        )
        .agg(
            F.count("*").alias("restarts"),
            F.min("created_on").alias("first_on"),
            F.max(F.struct("created_on", "id", "pid")).alias("last"),
        )
    )
    prev_restart = F.lag("last.created_on").over(
        Window.partitionBy("host", "app").orderBy("first_on")
    )
    non_rapid_count = F.when(
        F.col("first_on") - prev_restart <= interval(rapid_threshold), 0
    ).otherwise(1)
    return (
        buckets.withColumn("rapid", F.col("restarts") - non_rapid_count)
        .groupBy("host", "app", "msg_date")
        .agg(
            F.sum("restarts").alias("restart_count"),
            F.sum("rapid").alias("rapid_count"),
            F.max("last")["pid"].alias("last_pid"),
        )
    )


def find_logging_gaps(
    messages: DataFrame,
    hosts: DataFrame,
    gap_threshold: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return each host's logging gaps longer than ``gap_threshold``, with the preceding message.

    Such a gap can't fit inside a time bucket of that size, so only each bucket's first and last
    timestamps are compared. Message text is joined back only for the detected gaps.
    """
    bucket = time_bucket_index(F.col("created_on"), gap_threshold).alias("slot")
    buckets = messages.groupBy("id_host", bucket).agg(
        F.min("created_on").alias("first_on"), F.max("created_on").alias("gap_start")
    )
    host_window = Window.partitionBy("host").orderBy("slot")
    gaps = materialize(
        with_name(buckets, "host", hosts)
        .repartition("host")
        .groupBy("host", "slot")
        .agg(F.min("first_on").alias("first_on"), F.max("gap_start").alias("gap_start"))
        .select(
            "host", "gap_start", F.lead("first_on").over(host_window).alias("gap_end")
        )
        .filter(F.col("gap_end") - F.col("gap_start") > interval(gap_threshold))
        .join(hosts.selectExpr("id AS id_host", "name AS host"), "host"),
        "gaps",
    )
    gap_seconds = seconds_between(F.col("gap_start"), F.col("gap_end")).alias(
        "gap_seconds"
    )
    return (
        messages.withColumnRenamed("created_on", "gap_start")
        .join(gaps, ["id_host", "gap_start"])
        .groupBy("host", "gap_start", "gap_end")
        .agg(gap_seconds, F.max_by("msg", "id").alias("last_msg"))
    )
