"""Find the few records with duplicate keys in a large dataset of mostly unique records."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from logloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
)
from logloom.llm.documents import sliced

RECORDS_AT_ONCE = 500_000
BUCKETS_PER_PARTITION = 4


def find_duplicate_records(
    documents: DataFrame,
    extract_records: Callable[[pa.RecordBatch], dict[str, np.ndarray]],
    layout: np.dtype,
    expected_count: int,
    key_fields: Sequence[str] = ("key",),
) -> DataFrame:
    """Extract records from the documents and return those with duplicate ``key_fields``.

    Records are shuffled in binary packets, one per key range, which is much cheaper than one Spark
    row per record. A task sends only two records per key to that key's bucket. The rest are known
    duplicates and are spread evenly across buckets, so frequent keys do not cause skew.

    Args:
        extract_records: Returns one array per field of ``layout`` for a batch of documents.
        layout: Record dtype with signed integer fields. The first key field must be a 64-bit hash.
        expected_count: Estimated number of records, used to size buckets so each fits in memory.
    """
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = max(
        BUCKETS_PER_PARTITION * num_partitions,
        math.ceil(expected_count / RECORDS_AT_ONCE),
    )
    schema = pa.schema(
        (name, pa.from_numpy_dtype(layout[name])) for name in layout.names
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _rebatch_records(map(extract_records, sliced(batches)), layout):
            yield _build_packets(
                *_sort_records(records, key_fields), key_fields[0], num_buckets
            )

    def find_bucket_duplicates(packets: pa.Table) -> pa.Table:
        payloads = packets["records"]
        needs_check = packets["is_open"]
        records, is_first = _sort_records(
            _unpack_records(payloads.filter(needs_check), layout), key_fields
        )
        duplicates = records[~(is_first & np.append(is_first, True)[1:])]
        result = np.concatenate(
            [
                duplicates,
                _unpack_records(payloads.filter(pc.invert(needs_check)), layout),
            ]
        )
        return pa.table([result[name] for name in layout.names], schema=schema)

    # Sort so that bucket assignment is deterministic when a task is retried.
    return (
        documents.sortWithinPartitions("doc_id")
        .mapInArrow(assign_buckets, "bucket bigint, is_open boolean, records binary")
        .groupBy("bucket")
        .applyInArrow(find_bucket_duplicates, from_arrow_schema(schema))
    )


def _rebatch_records(
    batches: Iterable[dict[str, np.ndarray]], layout: np.dtype
) -> Iterator[np.ndarray]:
    """Yield non-empty record arrays of about `RECORDS_AT_ONCE` records each."""
    buffer, count = [], 0
    for columns in batches:
        records = np.empty(len(columns[layout.names[0]]), layout)
        for name in layout.names:
            records[name] = columns[name]
        buffer.append(records)
        count += len(records)
        if count >= RECORDS_AT_ONCE:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _sort_records(
    records: np.ndarray, key_fields: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records sorted by key and a mask marking the first record of each key."""
    keys = [np.ascontiguousarray(records[name]) for name in key_fields]
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    return records.take(order), run_start_mask(*(key[order] for key in keys))


def _build_packets(
    records: np.ndarray, is_first: np.ndarray, key: str, num_buckets: int
) -> pa.RecordBatch:
    """Split sorted ``records`` into packets. ``is_open`` is false for packets of known duplicates."""
    among_first_two = is_first | np.append(False, is_first[:-1])
    candidates = records[among_first_two]
    duplicates = records[~among_first_two]
    key_buckets = ((candidates[key] >> 33) + (1 << 30)) * num_buckets >> 31
    salts = np.arange(len(duplicates)) // math.ceil(len(records) / num_buckets)
    bucket_ids = np.append(
        key_buckets, (records[key][0] % num_buckets + salts) % num_buckets
    )

    needs_check = np.arange(len(records)) < len(candidates)
    starts = np.flatnonzero(run_start_mask(bucket_ids, needs_check))
    packed = _pack_records(
        np.concatenate([candidates, duplicates]), np.diff(starts, append=len(records))
    )
    columns = {
        "bucket": bucket_ids[starts],
        "is_open": needs_check[starts],
        "records": packed,
    }
    return pa.record_batch(columns)


def _pack_records(records: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Serialize records into packets, transposed into byte planes for better compression."""
    width = records.itemsize
    record_bytes = records.view(np.uint8).reshape(-1, width)
    planes = np.empty_like(record_bytes)
    for count, rows in _group_by_packet_size(counts):
        planes[rows] = (
            record_bytes[rows].reshape(-1, count, width).mT.reshape(-1, width)
        )
    return to_binary_array(planes, counts_to_offsets(counts) * width).cast(pa.binary())


def _unpack_records(packets: pa.ChunkedArray, layout: np.dtype) -> np.ndarray:
    width = layout.itemsize
    data, offsets = flatten_bytes(packets.combine_chunks())
    planes = data.reshape(-1, width)
    records = np.empty_like(planes)
    for count, rows in _group_by_packet_size(np.diff(offsets) // width):
        records[rows] = planes[rows].reshape(-1, width, count).mT.reshape(-1, width)
    return records.ravel().view(layout)


def _group_by_packet_size(counts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct packet size with the row indices of all packets of that size.

    A very large corpus has about as many packets as records, but very few distinct packet sizes.
    """
    starts = counts_to_offsets(counts)[:-1]
    for count in np.unique(counts).tolist():
        mask = counts == count
        yield count, concat_ranges(starts[mask], counts[mask])
