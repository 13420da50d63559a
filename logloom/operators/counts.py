"""Running message counts per UTC day, host and app.

Counts are only ever incremented. They are retained longer than the messages, so they can't be
recomputed from the message table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.times import utc_day
from logloom.operators.ids import id_bucket, generate_id

COUNT_KEYS = ("msg_date", "id_host", "id_app")


def compute_daily_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``msg_count`` per ``msg_date`` and ``group_cols``. Nulls form their own group."""
    return df.groupBy(utc_day().alias("msg_date"), *group_cols).agg(
        F.count("*").alias("msg_count")
    )


def with_grand_total(
    totals: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Ensure a cube or rollup has a grand total row, with ``count_cols`` 0 for empty input."""
    zero_row = totals.sparkSession.range(1).select(
        *(F.lit(0).alias(name) for name in count_cols)
    )
    agg_exprs = (
        F.max(column).alias(column) for column in totals.columns if column not in keys
    )
    return (
        totals.unionByName(zero_row, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def merge_daily_counts(
    existing: DataFrame, batch: DataFrame, last_id: int | Column
) -> DataFrame:
    """Upsert a batch of counts into the existing ones, recording each increment in ``added``.

    Existing rows keep their ids, and app matching is null-safe. The batch may have several rows per
    key. If ``existing`` does too, all are kept and the one with the lowest id is incremented.
    """
    ordered_window = Window.partitionBy("lane", *COUNT_KEYS).orderBy(
        F.asc_nulls_last("id")
    )
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_merge_target = F.row_number().over(ordered_window) == 1
    merged = (
        existing.selectExpr("id", *COUNT_KEYS, "msg_count", "0L AS added")
        .union(batch.selectExpr("NULL", *COUNT_KEYS, "0L", "msg_count"))
        # Each key maps to one id bucket, so a single shuffle covers the merge and id generation.
        .withColumn("lane", id_bucket(COUNT_KEYS))
        .repartition("lane")
        .withColumns(
            {"receives": is_merge_target, "added": F.sum("added").over(group_window)}
        )
        .filter("id IS NOT NULL OR receives")
        .withColumn("added", F.expr("IF(receives, added, 0)"))
        .withColumn("msg_count", F.expr("msg_count + added"))
        .withColumn("is_new", F.col("id").isNull())
    )
    new_id = generate_id(
        COUNT_KEYS, last_id, F.col("is_new").cast("int"), F.col("lane")
    )
    return merged.withColumn("id", F.coalesce("id", new_id)).drop("lane", "receives")


def reconcile_daily_counts(messages: DataFrame, counts: DataFrame) -> DataFrame:
    """Return groups whose count differs from the stored messages, from the oldest stored day on."""
    oldest_day = messages.agg(F.min("msg_date")).scalar()
    return (
        join_counts_with_stored_rows(
            messages, counts.filter(F.col("msg_date") >= oldest_day)
        )
        .selectExpr(*COUNT_KEYS, "stored_rows", "msg_count AS counted")
        .withColumn("difference", F.col("counted") - F.col("stored_rows"))
        .filter("difference != 0")
    )


def join_counts_with_stored_rows(messages: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the running ``msg_count`` and actual ``stored_rows`` per day, host id and app id."""
    return (
        counts.selectExpr(*COUNT_KEYS, "msg_count", "0L AS stored_rows")
        .union(messages.selectExpr(*COUNT_KEYS, "0L", "1L"))
        .groupBy(*COUNT_KEYS)
        .agg(
            F.sum("msg_count").alias("msg_count"),
            F.sum("stored_rows").alias("stored_rows"),
        )
    )
