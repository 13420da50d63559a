"""Generate unique ids without a global sort or a sequence shared across tasks.

Ids above the last used one are distributed round-robin across hash buckets, and each bucket assigns
its own independently. Ids have gaps, and a retried task generates the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_ID_BUCKETS = 16_384

# monotonically_increasing_id stores the row index in these low bits and the partition id above.
_ROW_BITS = 33


def id_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(NUM_ID_BUCKETS))


def generate_id(
    keys: Sequence[str],
    after: int | Column,
    reserve: int | Column = 1,
    bucket: Column | None = None,
) -> Column:
    """Generate an id above ``after`` for each row. ``keys`` must be unique among rows that get one.

    Args:
        reserve: The number of ids the row reserves, possibly zero. `reserved_id` derives them from
            the first.
        bucket: A column holding the `id_bucket` of the keys, if rows are already partitioned by it.
    """
    bucket = id_bucket(keys) if bucket is None else bucket
    preceding_rows = (
        Window.partitionBy(bucket)
        .orderBy(*keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        F.zeroifnull(F.sum(F.lit(reserve)).over(preceding_rows)) * NUM_ID_BUCKETS
        + bucket
        + after
        + 1
    )


def reserved_id(first_id: Column, position: Column) -> Column:
    """Return the id at the 1-based ``position`` in a reservation. Ids increase with position."""
    return first_id + (position - 1) * NUM_ID_BUCKETS


def with_row_ids(materialized_df: DataFrame, after: int) -> DataFrame:
    """Add an ``id`` to rows that have no key, using one increasing range per partition.

    This needs no shuffle. Apply it directly to a materialized table: only a scan has a
    deterministic row order across task retries.
    """
    numbered = materialized_df.withColumn("id", F.monotonically_increasing_id())
    row_index = F.col("id") % (1 << _ROW_BITS)
    partition_id = F.shiftright("id", _ROW_BITS)
    (max_partition_rows,) = numbered.agg(F.zeroifnull(F.max(row_index)) + 1).first()
    return numbered.withColumn(
        "id", partition_id * max_partition_rows + row_index + after + 1
    )


def max_id(df: DataFrame) -> Column:
    """Return the maximum ``id`` as a scalar subquery, or 0 if there are no rows."""
    return df.agg(F.zeroifnull(F.max("id"))).scalar()
