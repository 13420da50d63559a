"""Security analytics on logins, sessions and firewall denials parsed from message text."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import field_value, non_empty_field_value
from logloom.functions.times import interval, seconds_between, utc_day
from logloom.operators.ordered import OrderedRows
from logloom.sources.scratch import materialize


def detect_failed_login_bursts(
    messages: DataFrame,
    min_failures: int = 10,
    window_duration: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Return the days on which an address reached ``min_failures`` failed logins in a time window.

    Failures are counted across all hosts. Each one emits +1 at its timestamp and -1 after
    ``window_duration``. The sliding-window count (``load``) is then a running sum, whose cost does
    not depend on how many failures fall within one window.
    """
    text = F.col("msg")
    event_time = F.col("created_on")
    delta_rows = F.stack(
        F.lit(2),
        event_time,
        F.lit(1),
        event_time + interval(window_duration),
        F.lit(-1),
    )
    deltas = materialize(
        messages.filter(text.startswith("login failed "))
        .select(
            "id_host", event_time, non_empty_field_value(text, "from").alias("address")
        )
        .filter(F.col("address").isNotNull())
        .select("id_host", "address", delta_rows.alias("moment", "change"))
        .groupBy("address", "moment", "id_host")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("failures"),
        ),
        "load-changes",
    )
    return (
        OrderedRows(deltas, ["address"], ["moment"])
        .with_running_sum("load", F.col("change"))
        .filter("failures > 0")
        .groupBy("address", utc_day("moment").alias("msg_date"))
        .agg(
            F.max("load").alias("peak_load"),
            F.min(F.when(F.col("load") >= min_failures, F.col("moment"))).alias(
                "first_alert_on"
            ),
            F.sum("failures").alias("failure_count"),
            F.count_distinct("id_host").alias("host_count"),
        )
        .filter(F.col("peak_load") >= min_failures)
    )


def build_login_sessions(messages: DataFrame) -> DataFrame:
    """Return one row per opened session, closed only if the process's next event is a close."""
    text = F.col("msg")
    is_open = text.startswith("session opened ")
    is_close = text.startswith("session closed ")
    events = materialize(
        messages.filter(is_open | (is_close & F.col("pid").isNotNull())).select(
            "id",
            "id_host",
            "pid",
            "created_on",
            is_open.alias("opens"),
            F.when(is_open, field_value(text, "user")).alias("user_name"),
        ),
        "session-events",
    )
    close_event = F.when(~F.col("opens"), F.struct("id", "created_on"))
    return (
        OrderedRows(events, ["id_host", "pid"], ["created_on", "id"])
        .with_neighbours(lambda w: {"closing": F.lead(close_event).over(w)})
        .filter("opens")
        .select(
            F.col("id").alias("open_id"),
            "id_host",
            "pid",
            "user_name",
            F.col("created_on").alias("opened_on"),
            F.col("closing.id").alias("close_id"),
            F.col("closing.created_on").alias("closed_on"),
        )
        .withColumn(
            "duration_seconds", seconds_between(F.col("opened_on"), F.col("closed_on"))
        )
    )


def attribute_denials_to_devices(messages: DataFrame) -> DataFrame:
    """Match each firewall denial to the device that last leased its source address on that host.

    This is an as-of join: leases and denials are sorted together by time, leases first on ties, and
    the latest lease is forward-filled. Each denial is therefore paired with at most one lease.
    """
    text = F.col("msg")
    is_denial = text.startswith("action=deny ")
    is_lease = text.startswith("lease granted ")
    address = F.when(is_denial, non_empty_field_value(text, "src")).otherwise(
        non_empty_field_value(text, "addr")
    )
    events = materialize(
        messages.filter(is_denial | is_lease).select(
            "id",
            "id_host",
            "created_on",
            address.alias("address"),
            is_denial.alias("denies"),
            F.when(is_lease, non_empty_field_value(text, "device")).alias("device"),
        ),
        "address-events",
    )
    lease = F.when(
        F.isnotnull("address") & F.isnotnull("device"), F.struct("id", "device")
    )
    return (
        OrderedRows(events, ["id_host", "address"], ["created_on", "denies", "id"])
        .with_last_known("lease", lease)
        .filter("denies")
        .withColumn("lease_id", F.col("lease.id"))
        .select("id", "id_host", "created_on", "address", "lease_id", "lease.device")
    )
