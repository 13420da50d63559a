"""Queries for searching, sampling and browsing messages."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logloom.functions.priority import CRITICAL_SEVERITIES, SEVERITIES
from logloom.functions.text import contains_text
from logloom.operators.dictionaries import decode, with_name
from logloom.operators.ordered import HAS_CUT, SLICE, OrderedRows, top_n_per_group
from logloom.operators.views import between

TIME_ORDER_COLUMNS = ["created_on", "id"]


def search_messages(
    messages: DataFrame,
    hosts: DataFrame,
    apps: DataFrame,
    severities: DataFrame,
    text: str = "",
    start: datetime | None = None,
    end: datetime | None = None,
    levels: Collection[str] = SEVERITIES,
) -> DataFrame:
    """Return messages containing ``text``, filtered by time range and severity ``levels``."""
    matches = between(messages, start, end).filter(contains_text(F.col("msg"), text))
    selected_severities = severities.filter(F.col("name").isin(*levels))
    decoded = decode(
        matches, {"severity": selected_severities, "host": hosts, "app": apps}
    )
    return decoded.select(
        "id", "created_on", "host", "app", "severity", "pid", "msg_id", "msg"
    )


def get_latest_messages(
    messages: DataFrame, hosts: DataFrame, apps: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the latest ``limit`` messages for each host, with ``recency`` 1 for the newest."""
    newest_first = [F.desc(column) for column in TIME_ORDER_COLUMNS]
    df = messages.select("id_host", "id", "created_on", "id_app", "msg")
    latest_per_id = top_n_per_group(df, ["id_host"], newest_first, limit, "recency")
    # Look up names for the top rows only, then re-rank in case a host name has multiple ids.
    decoded = decode(latest_per_id, {"host": hosts, "app": apps})
    latest = top_n_per_group(decoded, ["host"], newest_first, limit, "recency")
    return latest.select("host", "recency", "id", "created_on", "app", "msg")


def sample_per_host(
    messages: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample each host's messages uniformly; each row represents ``weight`` messages.

    Rows are selected by a hash of their id and the seed, so the result is independent of input
    order.
    """
    df = messages.select("id", "id_host", "created_on", "msg")
    sample_key = F.xxhash64(F.lit(seed).cast("bigint"), "id")
    totals = messages.groupBy("id_host").agg(F.count("*").alias("total"))
    return (
        top_n_per_group(
            df, ["id_host"], [sample_key, F.col("id")], sample_size, "place"
        )
        .join(totals, "id_host")
        .select(
            *df.columns,
            (F.col("total") / F.least("total", F.lit(sample_size))).alias("weight"),
        )
    )


def get_error_context(
    messages: DataFrame, severities: DataFrame, context_size: int = 3
) -> DataFrame:
    """Return each critical message with its host's ``context_size`` messages before and after.

    Each row collects the ids of nearby critical messages, so message text is shuffled only once.
    """
    columns = ["id", "id_host", "created_on", "severity", "msg"]
    df = with_name(messages, "severity", severities, "left").select(*columns)
    trigger_id = F.when(F.col("severity").isin(*CRITICAL_SEVERITIES), F.col("id"))

    def collect_trigger_ids(window: WindowSpec) -> dict[str, Column]:
        nearby_ids = (
            F.lag(trigger_id, offset).over(window)
            for offset in range(-context_size, context_size + 1)
        )
        return {"triggers": F.array(*nearby_ids)}

    return (
        OrderedRows(df, ["id_host"], TIME_ORDER_COLUMNS, context_size)
        .with_neighbours(collect_trigger_ids)
        .select(*columns, F.posexplode("triggers").alias("index", "trigger_id"))
        .filter(F.col("trigger_id").isNotNull())
        .select(
            "trigger_id", (F.col("index") - context_size).alias("distance"), *columns
        )
    )


def collapse_repeats(messages: DataFrame) -> DataFrame:
    """Collapse a host's consecutive messages with the same app, severity and text into one row.

    Runs are first merged within each slice of a host's rows. Only the first and last run of a slice
    can cross a slice boundary, so only those go through a second merge.
    """
    columns = ["id_host", "id_app", "id_severity", "msg"]
    ordered = OrderedRows(
        messages.select(*TIME_ORDER_COLUMNS, *columns), ["id_host"], TIME_ORDER_COLUMNS
    )
    single_row_runs = ordered.sliced().selectExpr(
        "*", "id AS first_id", "created_on AS first_on", "1 AS repeat_count"
    )
    runs = _merge_adjacent_runs(single_row_runs, ordered.window, adjacent=F.lit(True))
    if ordered.is_cut:
        is_boundary_run = F.col(HAS_CUT) & F.col("is_outer")
        host_window = Window.partitionBy("id_host").orderBy(*TIME_ORDER_COLUMNS)
        crosses_boundary = F.col(SLICE) != F.lag(SLICE).over(host_window)
        merged = _merge_adjacent_runs(
            runs.filter(is_boundary_run), host_window, adjacent=crosses_boundary
        )
        runs = runs.filter(~is_boundary_run).unionByName(merged)
    return runs.selectExpr(
        "first_id", *columns, "first_on", "created_on AS last_on", "repeat_count"
    )


def _merge_adjacent_runs(
    runs: DataFrame, window: WindowSpec, adjacent: Column
) -> DataFrame:
    """Merge each run into the previous one if their content matches and they are ``adjacent``.

    A merged run is represented by its last row. ``is_outer`` flags the first and last run of each
    window partition.
    """
    matches_previous = (
        F.col(c).eqNullSafe(F.lag(c).over(window))
        for c in ("id_app", "id_severity", "msg")
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    run_start = F.expr(
        "IF(starts, struct(first_id, first_on, total - repeat_count AS before), NULL)"
    )
    flagged = runs.withColumns(
        {
            "starts": ~reduce(and_, matches_previous, adjacent),
            "total": F.sum("repeat_count").over(cumulative_window),
        }
    ).withColumns(
        {
            "head": F.last(run_start, ignorenulls=True).over(cumulative_window),
            "next_starts": F.lead("starts").over(window),
        }
    )
    return flagged.filter("next_starts IS NOT FALSE").withColumns(
        {
            "first_id": F.col("head.first_id"),
            "first_on": F.col("head.first_on"),
            "repeat_count": F.expr("total - head.before"),
            "is_outer": F.expr("next_starts IS NULL OR head.before = 0"),
        }
    )
