"""Message statistics that shuffle compact sketches and histograms instead of the raw text."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import field_values
from logloom.operators.counts import with_grand_total
from logloom.operators.dictionaries import with_name
from logloom.operators.quantiles import percentiles
from logloom.schemas import Table
from logloom.sources.releases import TableSet
from logloom.sources.scratch import materialize

# HyperLogLog with 2^15 registers has a standard error of 0.6%, and takes at most 32 KiB.
SKETCH_BITS = 15

ADDRESS_SKETCHES = Table("address_sketches", "msg_date date, sketch binary")


def estimate_distinct_texts(messages: DataFrame) -> DataFrame:
    """Count messages and estimate distinct texts per day; a null ``msg_date`` marks the total."""
    # Hash the text first because HLL sketches ignore empty strings.
    daily_sketches = messages.groupBy("msg_date").agg(
        F.count("*").alias("msg_count"),
        F.hll_sketch_agg(F.xxhash64("msg"), SKETCH_BITS).alias("sketch"),
    )
    totals = daily_sketches.rollup("msg_date").agg(
        F.sum("msg_count").alias("msg_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_texts"),
    )
    return with_grand_total(totals, ["msg_date"], ["msg_count", "distinct_texts"])


def update_address_sketches(messages: DataFrame, tables: TableSet) -> DataFrame:
    """Merge the messages' source addresses into the stored daily sketches and return all sketches.

    The update is idempotent, and a day's sketch is retained after its messages expire.
    """
    addresses = F.array_remove(field_values(F.col("msg"), "src", "from"), "")
    new_sketches = (
        messages.select("msg_date", F.explode_outer(addresses).alias("address"))
        .groupBy("msg_date")
        .agg(F.hll_sketch_agg("address", SKETCH_BITS).alias("sketch"))
    )
    with tables.changes():
        grouped = new_sketches.union(tables.read(ADDRESS_SKETCHES)).groupBy("msg_date")
        tables.replace(
            ADDRESS_SKETCHES, grouped.agg(F.hll_union_agg("sketch").alias("sketch"))
        )
    return tables.read(ADDRESS_SKETCHES)


def estimate_distinct_addresses(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated distinct ``addresses`` in an inclusive date range."""
    sketches_in_range = sketches.filter(F.col("msg_date").between(start_date, end_date))
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("addresses")
    )


def estimate_weekly_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate distinct addresses for each day and for its trailing 7-day window."""
    is_same_day = F.col("msg_date") == F.col("own_date")
    return (
        sketches.selectExpr(
            "sketch", "msg_date AS own_date", "explode(sequence(0, 6)) AS days_later"
        )
        .withColumn("msg_date", F.date_add("own_date", F.col("days_later")))
        .groupBy("msg_date")
        .agg(
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_addresses"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_addresses"),
        )
        .filter(F.col("day_addresses").isNotNull())
    )


def compute_length_quantiles(messages: DataFrame, apps: DataFrame) -> DataFrame:
    """Compute the p50, p95, p99 and maximum message length per app.

    Lengths have low cardinality, so an exact histogram is as compact as a sketch.
    """
    histogram = (
        with_name(messages, "app", apps, "left")
        .groupBy("app", F.length("msg").alias("value"))
        .agg(F.count("*").alias("frequency"))
    )
    percentile_cols = {"p50_length": 50, "p95_length": 95, "p99_length": 99}
    return percentiles(
        materialize(histogram, "lengths"),
        "app",
        percentile_cols,
        F.sum("frequency").alias("msg_count"),
        F.max("value").alias("max_length"),
    ).select("app", "msg_count", *percentile_cols, "max_length")


def find_frequent_texts(messages: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return heavy-hitter texts (at least ``1 / inverse_support`` of messages) with their counts.

    The first pass counts messages per hash bucket. A frequent text always falls in a frequent
    bucket, so the second pass counts only texts in those few buckets. There are no false negatives,
    regardless of row order.
    """
    texts = messages.select(
        "msg", F.pmod(F.xxhash64("msg"), F.lit(64 * inverse_support)).alias("bucket")
    )
    is_frequent = (
        F.col("count") * inverse_support >= messages.agg(F.count("*")).scalar()
    )
    # Safe to broadcast: at most inverse_support buckets can be frequent, regardless of table size.
    frequent_buckets = F.broadcast(
        texts.groupBy("bucket").count().filter(is_frequent).select("bucket")
    )
    candidate_counts = (
        texts.join(frequent_buckets, "bucket", "left_semi").groupBy("msg").count()
    )
    return candidate_counts.filter(is_frequent).withColumnRenamed(
        "count", "estimated_count"
    )
