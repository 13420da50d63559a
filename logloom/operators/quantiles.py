"""Exact percentiles of integers, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BIN_BITS = 12


def percentiles(
    histogram: DataFrame, key: str, percents: Mapping[str, int], *extra_aggs: Column
) -> DataFrame:
    """Compute nearest-rank percentiles per ``key``, with one column per entry in ``percents``.

    ``histogram`` has one row per key and integer ``value``, with its ``frequency``. It is
    aggregated into bins to find the bin containing each rank, and only those bins are sorted.
    ``extra_aggs`` are additional aggregates over each key's histogram.
    """
    # Wrap the key in a struct to make the joins null-safe.
    histogram = histogram.selectExpr(
        "*", f"struct({key}) AS key", f"value >> {BIN_BITS} AS bin"
    )
    key_window = Window.partitionBy("key")
    target_bins = (
        histogram.groupBy("key", "bin")
        .agg(F.sum("frequency").alias("size"))
        .withColumn(
            "before", F.sum("size").over(key_window.orderBy("bin")) - F.col("size")
        )
        .withColumn("total", F.sum("size").over(key_window))
        .withColumn("percent", F.explode(F.lit(sorted(set(percents.values())))))
        .withColumn(
            "rank", F.expr("greatest((percent * total + 99) DIV 100, 1) - before")
        )
        .filter("rank BETWEEN 1 AND size")
    )
    running_count = F.sum("frequency").over(
        Window.partitionBy("key", "percent").orderBy("value")
    )
    aggs = (
        F.expr(f"min(IF(percent = {p}, reached, NULL)) AS {n}")
        for n, p in percents.items()
    )
    result = (
        histogram.join(target_bins, ["key", "bin"])
        .withColumn("reached", F.when(running_count >= F.col("rank"), F.col("value")))
        .groupBy("key")
        .agg(*aggs)
    )
    if extra_aggs:
        result = result.join(histogram.groupBy("key").agg(*extra_aggs), "key")
    return result.select("key.*", *result.columns[1:])
