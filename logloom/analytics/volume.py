"""Log volume analytics. Most queries use the daily counts, which outlive message retention."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.analytics.errors import flag_errors
from logloom.functions.text import ascii_lower
from logloom.operators.dictionaries import with_name
from logloom.operators.ordered import top_n_per_group

SILENT_AFTER_DAYS = 7
NEW_HOST_DAYS = 30
BASELINE_DAYS = 28


def compute_daily_host_totals(counts: DataFrame, hosts: DataFrame) -> DataFrame:
    """Sum ``msg_count`` by ``host`` and day, partitioned by host for downstream operations."""
    total = F.sum("msg_count").alias("msg_count")
    totals_per_id = counts.groupBy("id_host", "msg_date").agg(total)
    decoded = with_name(totals_per_id, "host", hosts)
    return decoded.repartition("host").groupBy("host", "msg_date").agg(total)


def classify_host_activity(
    counts: DataFrame, hosts: DataFrame, as_of: date
) -> DataFrame:
    """Return each host's activity up to ``as_of`` and its status: never, silent, new or active."""
    active_counts = counts.filter(
        (F.col("msg_date") <= as_of) & (F.col("msg_count") > 0)
    )
    activity = (
        compute_daily_host_totals(active_counts, hosts)
        .groupBy("host")
        .agg(
            F.min("msg_date").alias("first_date"),
            F.max("msg_date").alias("last_date"),
            F.count("*").alias("active_days"),
            F.sum("msg_count").alias("msg_count"),
        )
    )
    status = (
        F.when(F.col("last_date").isNull(), "never")
        .when(F.datediff(F.lit(as_of), "last_date") >= SILENT_AFTER_DAYS, "silent")
        .when(F.datediff(F.lit(as_of), "first_date") < NEW_HOST_DAYS, "new")
        .otherwise("active")
    )
    all_hosts = hosts.selectExpr("name AS host").distinct()
    return (
        all_hosts.join(activity, "host", "left").fillna(0).withColumn("status", status)
    )


def find_top_talkers(
    counts: DataFrame, hosts: DataFrame, apps: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's ``top_n`` host and app pairs by volume, with their share of the total."""
    host_counts = with_name(counts.filter("msg_count > 0"), "host", hosts)
    order_by = [F.desc("msg_count"), F.col("id")]
    top_talkers = top_n_per_group(host_counts, ["msg_date"], order_by, top_n, "place")
    totals = host_counts.groupBy("msg_date").agg(F.sum("msg_count").alias("total"))
    return with_name(
        top_talkers.join(totals, "msg_date"), "app", apps, "left"
    ).selectExpr(
        "msg_date",
        "place",
        "host",
        "app",
        "msg_count",
        "msg_count / total AS day_share",
    )


def detect_volume_spikes(
    counts: DataFrame, hosts: DataFrame, z_threshold: int = 3, min_count: int = 10
) -> DataFrame:
    """Return the days on which a host's volume z-score exceeded ``z_threshold``.

    The baseline is the preceding four weeks. The comparison uses integer arithmetic, scaled by the
    number of days, to avoid rounding errors.
    """
    total = F.col("msg_count").cast("decimal(15,0)")
    host_window = Window.partitionBy("host").orderBy(F.unix_date("msg_date"))
    baseline_window = host_window.rangeBetween(-BASELINE_DAYS, -1)
    scaled_excess = total * BASELINE_DAYS - F.col("sum")
    scaled_variance = F.col("squares") * BASELINE_DAYS - F.col("sum") * F.col("sum")
    return (
        compute_daily_host_totals(counts, hosts)
        .withColumns(
            {
                "age": F.datediff("msg_date", F.min("msg_date").over(host_window)),
                "sum": F.zeroifnull(F.sum(total).over(baseline_window)),
                "squares": F.zeroifnull(F.sum(total * total).over(baseline_window)),
            }
        )
        .filter((F.col("age") >= BASELINE_DAYS) & (F.col("msg_count") >= min_count))
        .filter(
            (scaled_excess > 0)
            & (scaled_excess * scaled_excess > scaled_variance * z_threshold**2)
        )
        .select(
            "host",
            "msg_date",
            "msg_count",
            (F.col("sum").cast("double") / BASELINE_DAYS).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / BASELINE_DAYS).alias("baseline_sd"),
        )
    )


def compute_weekly_app_volume(counts: DataFrame, apps: DataFrame) -> DataFrame:
    """Count each app's messages and hosts per week (from Monday), with week-over-week growth."""
    previous_week = (
        Window.partitionBy("app")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        with_name(counts, "app", apps, "left")
        .groupBy(
            "app", F.date_sub("msg_date", F.weekday("msg_date")).alias("week_start")
        )
        .agg(
            F.sum("msg_count").alias("msg_count"),
            F.count_distinct("id_host").alias("host_count"),
        )
        .withColumn(
            "previous_count", F.zeroifnull(F.sum("msg_count").over(previous_week))
        )
        .withColumn(
            "growth", F.expr("try_divide(msg_count - previous_count, previous_count)")
        )
    )


def forecast_host_volume(
    counts: DataFrame, hosts: DataFrame, start: date, days_ahead: int = 14
) -> DataFrame:
    """Forecast each host's daily total from ``start`` onward, alongside actuals where available.

    The forecast is the median of three estimates from the four weeks before ``start``: the latest
    total for the same weekday, the median for that weekday, and the median of the last seven days.
    This is robust to a one-off spike or outage but captures weekly seasonality and level shifts.
    """
    age_days = F.datediff(F.lit(start), "msg_date")
    history = compute_daily_host_totals(
        counts.filter(F.col("msg_date") < start + timedelta(days_ahead)), hosts
    )
    recent_entry = F.when(age_days <= BASELINE_DAYS, F.struct(age_days, "msg_count"))

    def get_total(days_before: Column | int) -> Column:
        return F.zeroifnull(F.try_element_at("totals", F.lit(days_before)))

    day_offset = F.col("ahead")
    same_weekday = [
        get_total(weeks * 7 - day_offset % 7)
        for weeks in range(1, BASELINE_DAYS // 7 + 1)
    ]
    last_week = [get_total(days) for days in range(1, 8)]
    forecast = _median([same_weekday[0], _median(same_weekday), _median(last_week)])
    return (
        history.groupBy("host")
        .agg(
            F.max(age_days).alias("age"),
            F.map_from_entries(F.collect_list(recent_entry)).alias("totals"),
        )
        .filter("age > 0")
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days_ahead - 1))))
        .select(
            "host",
            F.date_add(F.lit(start), day_offset).alias("msg_date"),
            get_total(-day_offset).alias("actual_count"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast_count"),
        )
    )


def find_exclusion_candidates(
    messages: DataFrame, hosts: DataFrame, apps: DataFrame, severities: DataFrame
) -> DataFrame:
    """Count the messages, bytes and errors removed by excluding each lowercase host or app name."""
    source_stats = (
        flag_errors(messages, severities)
        .groupBy("id_host", "id_app")
        .agg(
            F.count("*").alias("msg_count"),
            F.sum(F.octet_length("msg")).alias("text_bytes"),
            F.count_if("is_error").alias("error_count"),
        )
    )
    decoded = with_name(
        with_name(source_stats, "host", hosts, "left"), "app", apps, "left"
    )
    names = F.array(ascii_lower(F.col("host")), ascii_lower(F.nullif("app", F.lit(""))))
    return (
        decoded.withColumn("name", F.explode(F.array_distinct(F.array_compact(names))))
        .groupBy("name")
        .agg(*(F.sum(c).alias(c) for c in ("msg_count", "text_bytes", "error_count")))
        .withColumn(
            "msg_share", F.col("msg_count") / messages.agg(F.count("*")).scalar()
        )
    )


def _median(values: list[Column]) -> Column:
    sorted_values = F.sort_array(F.array(*values))
    mid = len(values) // 2
    return (
        sorted_values[mid]
        if len(values) % 2
        else (sorted_values[mid - 1] + sorted_values[mid]) / 2
    )
