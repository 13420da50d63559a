"""Ordered window operations that stay parallel under key skew.

A plain window puts all rows of a key into one task. Here a large key is range-partitioned into
slices at sampled boundaries, as in a distributed sort, so neither a busy host nor a burst of rows
with the same timestamp ends up in a single task. Sampling only determines the boundaries; results
are exact wherever they fall.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logloom.functions.times import epoch_micros
from logloom.operators.joins import with_columns_barrier

MIN_SLICE_ROWS = 25_000
MAX_SLICES = 16_384
SAMPLE_ROWS_PER_SLICE = 32

# Helper columns: a row's slice number (increasing in sort order) and whether its key is split.
SLICE = "_slice"
HAS_CUT = "_has_cut"


class OrderedRows:
    """Rows partitioned by ``keys`` and sorted by the non-null ``order_by`` columns.

    The constructor counts and samples the rows, so they should be materialized.

    Args:
        reach: The maximum ``lag`` or ``lead`` offset that `with_neighbours` may use.
        row_count: The number of rows, if known, to avoid counting them.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        reach: int = 1,
        row_count: int | None = None,
    ) -> None:
        self.rows = rows
        self.keys = list(keys)
        self.order = list(order_by)
        self.window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
        time_cols = {name for name, dtype in rows.dtypes if dtype == "timestamp_ntz"}
        sort_cols = (
            epoch_micros(F.col(c)).alias(c) if c in time_cols else c for c in order_by
        )
        self._position = F.struct(F.struct(*keys).alias("key"), *sort_cols)
        total = rows.count() if row_count is None else row_count
        self._marks, self._mark_count = self._draw_marks(reach, total)

    @property
    def is_cut(self) -> bool:
        """Whether any key has more than one slice."""
        return self._mark_count > 0

    def sliced(self) -> DataFrame:
        """Return the rows with `SLICE` and `HAS_CUT` added, for use with ``window``."""
        return self._zoned().select(*self.rows.columns, SLICE, HAS_CUT)

    def with_neighbours(
        self, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> DataFrame:
        """Add ``lag`` and ``lead`` columns built over the window. The sort key must be unique.

        Rows near a boundary are replicated to the adjacent slice, so each slice contains the
        neighbours of its own rows and one shuffle is enough.
        """
        new_cols = build_columns(self.window)
        if not self.is_cut:
            return self.sliced().withColumns(new_cols).drop(SLICE, HAS_CUT)
        source_slice = F.col("_home")
        target_slices = F.expr("""CASE _zone % 3 WHEN 0 THEN array(_home)
            WHEN 1 THEN array(_home, _home + 1) ELSE array(_home, _home - 1) END""")
        return (
            self._zoned()
            .withColumnRenamed(SLICE, "_home")
            .select(
                *self.rows.columns, source_slice, F.explode(target_slices).alias(SLICE)
            )
            .withColumns(new_cols)
            .filter(F.col(SLICE) == source_slice)
            .drop("_home", SLICE)
        )

    def with_running_sum(
        self, name: str, value: Column, keep_slice: bool = False
    ) -> DataFrame:
        """Add the running sum of ``value`` per key, including rows tied with the current one.

        With ``keep_slice``, the output also has the `SLICE` column that `sliced` assigns.
        """
        local_sum = F.sum(value).over(self.window)
        with_carry = self._with_carry(F.sum(value), F.sum)
        output_cols = [*self.rows.columns, SLICE] if keep_slice else self.rows.columns
        return with_carry.select(
            *output_cols, (local_sum + F.zeroifnull("_carry")).alias(name)
        )

    def with_last_known(self, name: str, value: Column) -> DataFrame:
        """Add ``value`` forward-filled per key: the last non-null value up to the current row."""

        def last_non_null(column: Column) -> Column:
            return F.last(column, ignorenulls=True)

        filled = last_non_null(value).over(
            self.window.rowsBetween(Window.unboundedPreceding, 0)
        )
        slice_last = F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order)))
        with_carry = self._with_carry(slice_last, last_non_null)
        return with_carry.select(
            *self.rows.columns, F.coalesce(filled, "_carry").alias(name)
        )

    def _with_carry(
        self, slice_agg: Column, combine: Callable[[Column], Column]
    ) -> DataFrame:
        """Add ``_carry``, the aggregate over the key's preceding slices."""
        if not self.is_cut:
            return self.sliced().withColumn("_carry", F.lit(None))
        zoned = self._zoned().withColumn("_key", F.struct(*self.keys))
        preceding = Window.partitionBy("_key").orderBy(SLICE)
        preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
        carries = (
            zoned.filter(HAS_CUT)
            .groupBy("_key", SLICE)
            .agg(slice_agg.alias("_carry"))
            .withColumn("_carry", combine(F.col("_carry")).over(preceding))
        )
        # Safe to broadcast: only split keys remain, so at most two rows for each of MAX_SLICES
        # boundaries.
        return zoned.join(F.broadcast(carries), ["_key", SLICE], "left")

    def _zoned(self) -> DataFrame:
        """Add ``_zone``, the number of markers up to the row (by binary search), and the slice."""
        if not self.is_cut:
            return self.rows.withColumns({SLICE: F.lit(0), HAS_CUT: F.lit(False)})
        rows = with_columns_barrier(
            self.rows, _marks=self._marks, _position=self._position
        )
        rows = rows.withColumn("_zone", F.lit(0))
        for step in (
            1 << bit for bit in reversed(range(self._mark_count.bit_length()))
        ):
            next_zone = (
                f"_zone + IF(get(_marks, _zone + {step - 1}) <= _position, {step}, 0)"
            )
            rows = rows.withColumn("_zone", F.expr(next_zone))
        nearest_keys = "get(_marks, _zone - 1).key, get(_marks, _zone).key"
        is_split = F.expr(f"(_position.key IN ({nearest_keys})) IS TRUE")
        rows = with_columns_barrier(rows, _zone=F.col("_zone"), _has_cut=is_split)
        return rows.withColumn(SLICE, F.expr("(_zone + 1) DIV 3"))

    def _draw_marks(self, reach: int, total: int) -> tuple[Column | None, int]:
        """Return a sorted array of sampled markers, three per slice boundary, and its length.

        The middle marker is the boundary. The others lie ``reach`` sampled rows before and after
        it, and therefore at least that many input rows away.
        """
        partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        slice_rows = max(MIN_SLICE_ROWS, total // min(4 * partitions, MAX_SLICES))
        if total <= slice_rows:
            return None, 0

        stride = SAMPLE_ROWS_PER_SLICE * reach
        positions = self.rows.select(self._position.alias("position"))
        key_window = Window.partitionBy("position.key").orderBy("position")
        rank = F.row_number().over(key_window)
        marker_cols = [
            F.lead("position", offset).over(key_window) for offset in (-reach, 0, reach)
        ]
        markers = (
            positions.sample(min(stride / slice_rows, 1.0), seed=0)
            .select(rank.alias("rank"), F.array(*marker_cols).alias("marks"))
            .filter((F.col("rank") % stride == 0) & F.col("marks")[2].isNotNull())
            .agg(F.sort_array(F.flatten(F.collect_list("marks"))).alias("marks"))
        )
        markers_json, count = markers.select(
            F.to_json("marks"), F.size("marks")
        ).first()
        return F.from_json(F.lit(markers_json), markers.schema["marks"].dataType), count


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    rank: str,
) -> DataFrame:
    """Return each group's first ``count`` rows in sort order, numbered from 1 in column ``rank``.

    Spark pushes the limit into every map task, so a skewed group sends only a few rows per task to
    its reducer. Above the threshold for that optimization, the groups are salted instead.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank, row_number).filter(F.col(rank) <= count)

    conf = rows.sparkSession.conf
    if count > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salts = int(conf.get("spark.sql.shuffle.partitions"))
        rows = take_top_n(
            rows, *keys, F.pmod(F.xxhash64(*rows.columns), F.lit(num_salts))
        )
    return take_top_n(rows, *keys)
