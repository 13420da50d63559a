"""Retention: the store keeps the latest N days *that have messages*.

Retention does not depend on wall-clock time. A pause in logging therefore expires no history,
while a single future-dated message counts as one of the N days.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.times import utc_day
from logloom.settings import validate_days_to_keep
from logloom.sources.scratch import materialize


@dataclass(frozen=True)
class RetentionWindow:
    """The days to retain, newest first, formatted as partition values.

    They are strings because a faulty clock can produce dates that Python cannot represent.
    """

    days: tuple[str, ...]

    @classmethod
    def of(cls, days: DataFrame, days_to_keep: int) -> RetentionWindow:
        """Build the window from the ``msg_date`` values of the store and the batch."""
        latest_days = get_latest_days(days, days_to_keep).select(
            F.col("msg_date").cast("string")
        )
        return cls(tuple(day for (day,) in latest_days.collect()))

    def keeps(self, day: Column) -> Column:
        """Return a predicate for retained days. It uses a literal to allow predicate pushdown."""
        return day >= F.lit(self.days[-1]).cast("date") if self.days else F.lit(False)

    def expired(self, stored_days: list[str]) -> set[str]:
        return set(stored_days) - set(self.days)


def get_batch_days(staged: DataFrame) -> DataFrame:
    """Return the distinct UTC days (``msg_date``) of a staged batch."""
    return staged.select(utc_day().alias("msg_date")).distinct()


def get_latest_days(days: DataFrame, days_to_keep: int) -> DataFrame:
    validate_days_to_keep(days_to_keep)
    return (
        days.select("msg_date")
        .distinct()
        .orderBy(F.desc("msg_date"))
        .limit(days_to_keep)
    )


def drop_expired_rows(staged: DataFrame, retention: RetentionWindow) -> DataFrame:
    """Add ``msg_date`` and keep only the rows within the retention window.

    This runs before dictionaries and counts are updated, so expired late arrivals affect neither.
    """
    return staged.withColumn("msg_date", utc_day()).filter(
        retention.keeps(F.col("msg_date"))
    )


def preview_retention(
    messages: DataFrame, staged: DataFrame, days_to_keep: int
) -> DataFrame:
    """Report whether publishing the batch would keep, create, drop or refuse each day."""
    days = (
        messages.selectExpr("msg_date", "TRUE AS is_stored")
        .union(staged.select(utc_day(), F.lit(False)))
        .groupBy("msg_date")
        .agg(
            F.count_if("is_stored").alias("stored_rows"),
            F.count_if(~F.col("is_stored")).alias("staged_rows"),
        )
    )
    days = materialize(days, "days")
    cutoff = get_latest_days(days, days_to_keep).agg(F.min("msg_date")).scalar()
    in_window = F.col("msg_date") >= F.col("cutoff")
    is_stored = F.col("stored_rows") > 0
    action = (
        F.when(in_window & is_stored, "keep")
        .when(in_window, "create")
        .when(is_stored, "drop")
    )
    return days.withColumn("cutoff", cutoff).withColumn(
        "verdict", action.otherwise("refuse")
    )
