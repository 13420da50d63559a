"""Skew-tolerant joins against lookup tables of any size with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table that has just been grouped by ``keys``.

    Spark broadcasts the lookup table if it is small enough. Otherwise it splits skewed keys across
    tasks, but only if both sides come directly from a shuffle, and it won't reshuffle a table by
    the keys it was grouped by. Presenting the join keys as new columns forces that shuffle.
    """
    return rows.join(
        with_columns_barrier(lookup_df, **{key: F.col(key) for key in keys}),
        list(keys),
        how,
    )


def with_columns_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but the optimizer can't inline or duplicate the column expressions."""
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select(
        *(c for c in rows.columns if c not in columns), F.inline(F.array(values))
    )
