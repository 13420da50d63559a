"""Shared Spark helpers for the operators: key deduplication, Arrow batching and label sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logloom.llm.arrays import counts_to_offsets

# Small enough that the arrays derived from a slice fit in the CPU cache.
SLICE_BYTES = 512 * 1024
_ROW_BYTES = 256


def deduplicate_by_key(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null ``key`` and keep the greatest row per key, by struct ordering.

    The duplicate check reads only the key column, so full rows are never shuffled when keys are
    already unique.
    """
    rows = rows.where(F.col(key).isNotNull())
    if rows.groupBy(key).count().where("count > 1").isEmpty():
        return rows
    sort_key = F.struct(
        *(_quote_identifier(name) for name, dtype in rows.dtypes if "map<" not in dtype)
    )
    return (
        rows.groupBy(key)
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Request a shuffle hash join for a narrow result table that is joined to the texts by ID.

    The table grows with the corpus, so it is never broadcast; a hash join avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def sliced(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` in ``column``, or one oversized row."""
    for batch in batches:
        offsets = counts_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            max_stop = (
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
            )
            stop = max(int(max_stop), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def with_computed_columns(
    rows: DataFrame,
    schema: str,
    compute: Callable[[pa.RecordBatch], Mapping[str, Any]],
    slice_bytes: int = SLICE_BYTES,
    **extra_inputs: Column,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    ``compute`` receives slices of ``text`` and ``extra_inputs``, and returns one array per column.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    input_names = ["text", *extra_inputs]

    @F.arrow_udf(spark_schema)
    def compute_udf(*columns: pa.Array) -> pa.Array:
        slices = sliced(
            [pa.record_batch(list(columns), input_names)], max_bytes=slice_bytes
        )
        results = (
            pa.record_batch(compute(batch), schema=arrow_schema) for batch in slices
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    # Wrap the UDF in a generator so it is evaluated once, even if a later filter uses its output.
    new_columns = F.inline(
        F.array(compute_udf(F.col("text").cast("string"), *extra_inputs.values()))
    )
    return rows.select(
        *map(_quote_identifier, rows.drop(*spark_schema.names).columns), new_columns
    )


def filter_by_text(
    rows: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter rows on ``text`` with ``filter_fn``, returning only the original columns unchanged."""
    return filter_fn(rows.select("text", F.struct("*").alias("row"))).select("row.*")


def map_rows(
    rows: DataFrame,
    work: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str,
    bulk: str,
) -> DataFrame:
    """Stream each partition's rows through ``work`` as dicts and return the rows it yields.

    Input and output batches are bounded by the size of the ``bulk`` column, where present.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    has_bulk_column = bulk in rows.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = sliced(batches, bulk) if has_bulk_column else batches
        buffer, buffered_bytes = [], 0
        for result in work(row for batch in slices for row in batch.to_pylist()):
            buffer.append(result)
            buffered_bytes += _ROW_BYTES + len(result.get(bulk) or "")
            if buffered_bytes >= 4 * SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def sample_labelled_documents(
    documents_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by ID hash, returning ``draw``, ``text`` and ``label``.

    ``labels_df`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and a
    document with both labels gets 0. The sample is independent of input partitioning.
    """
    id_hash = F.xxhash64("doc_id").alias("draw")
    sampled_labels_df = (
        labels_df.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .join(documents_df.select("doc_id"), "doc_id", "left_semi")
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )
    texts_df = deduplicate_by_key(documents_df.select("doc_id", "text"))
    return texts_df.join(F.broadcast(sampled_labels_df), "doc_id").select(
        id_hash, "text", "label"
    )


def _quote_identifier(column: str) -> str:
    return f"`{column.replace('`', '``')}`"
