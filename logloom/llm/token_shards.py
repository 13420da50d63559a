"""Read and write token ids as Huffman-coded shard files with block-level random access.

A shard folder contains a Parquet table, ``manifest``, that lists the shards in order. Each task
attempt writes to unique file names and Spark commits the manifest rows of only one attempt, so
files orphaned by a lost executor are never read. A shard has these sections (little-endian):

=============  ===================================================================================
codes          The concatenated, encoded token ids, most significant bit first, padded to a byte.
code lengths   One byte per vocabulary id. These define the canonical Huffman code.
documents      An int64 ``doc_id`` per document, followed by an int64 token count per document.
checkpoints    The int64 bit offset of each block of ids, plus the end offset of the last block.
trailer        Size of the codes in bytes, vocabulary size, document count, ids per block, `MAGIC`.
=============  ===================================================================================
"""

from __future__ import annotations

import itertools
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    run_start_mask,
)
from logloom.llm.documents import sliced
from logloom.llm.huffman import CanonicalCode, compute_code_lengths
from logloom.llm.tokenizing import BATCH_BYTES, BroadcastTokenizer
from logloom.operators.ordered import OrderedRows
from logloom.sources.filesystem import (
    create_file,
    open_file,
    qualify,
    require_empty,
    resolve,
    escape_globs,
)
from logloom.sources.scratch import materialize, scratch_scope

MAGIC = b"HUFFTOK1"
IDS_PER_READ = 8_000_000

_IDS_PER_BATCH = 2_000_000
_TRAILER_FORMAT = "<qqqq8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_WRITE_RESULT_SCHEMA = (
    "part int, number int, file string, n_documents bigint, n_tokens bigint"
)
_MANIFEST_SCHEMA = "file string, start bigint, n_documents bigint, n_tokens bigint"


@dataclass(frozen=True)
class ShardFormat:
    """Layout options for token shards.

    Attributes:
        end_id: End-of-document token id, appended to every document.
        max_code_bits: Maximum code length. The decoding table has ``2 ** max_code_bits`` entries.
        block_ids: Number of ids between checkpoints, which is the minimum a random read decodes.
        shard_bytes: Approximate shard size before compression. Documents are never split.
    """

    end_id: int = 0
    max_code_bits: int = 18
    block_ids: int = 1024
    shard_bytes: int = 256 * 1024 * 1024


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer: BroadcastTokenizer,
    layout: ShardFormat = ShardFormat(),
) -> None:
    """Tokenize each ``text`` and write the ids to a new or empty folder, sorted by ``doc_id``.

    All shards share one Huffman code, built from global token counts. Null or empty text produces
    only the end id, and long text is not truncated. Rows that share a ``doc_id`` are all written,
    in a deterministic order, so upsampled documents keep every copy. Rows with a null ``doc_id``
    and extra columns are ignored. Empty input produces an empty manifest.
    """
    if not 0 <= layout.end_id < tokenizer.id_count:
        raise ValueError(f"The end id {layout.end_id} isn't in the vocabulary")
    folder = require_empty(documents.sparkSession, folder)
    texts = documents.selectExpr("CAST(doc_id AS bigint)", "CAST(text AS string)")
    tokenize = partial(_tokenize, tokenizer=tokenizer, end_id=layout.end_id)

    with scratch_scope():
        tokenized = texts.dropna(subset="doc_id").mapInArrow(
            tokenize, "doc_id bigint, ids binary"
        )
        tokenized = materialize(tokenized, "token-ids", compression="zstd")
        lengths = compute_code_lengths(
            _count_token_ids(tokenized, tokenizer), layout.max_code_bits
        )
        write_partition = partial(
            _write_shards,
            folder=folder,
            lengths=lengths,
            id_type=tokenizer.id_type,
            layout=layout,
        )
        sort_keys = "doc_id", F.xxhash64("ids")
        sorted_docs = tokenized.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        write_results = materialize(
            sorted_docs.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA), "shards"
        )

        shards = OrderedRows(
            write_results.withColumn("corpus", F.lit(0)), ["corpus"], ["part", "number"]
        )
        manifest = shards.with_running_sum("stop", F.col("n_tokens")).selectExpr(
            "file", "stop - n_tokens AS start", "n_documents", "n_tokens"
        )
        manifest.write.parquet(f"{folder}/manifest")


def read_token_shards(
    spark: SparkSession, folder: str, ids_per_read: int = IDS_PER_READ
) -> DataFrame:
    """Read the ``doc_id``, ``start``, ``n_tokens`` and ``ids`` of every document in the shards.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers, including the end id. Large shards are split across multiple tasks.
    """
    folder = qualify(spark, folder)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        escape_globs(f"{folder}/manifest")
    )
    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(ids_per_read))
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        manifest.select("file", "start", split_starts.alias("first"))
        .repartition(num_partitions, "file", "first")
        .mapInArrow(
            partial(_read_documents, folder=folder, ids_per_read=ids_per_read),
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )
    )


class ShardReader:
    """Random-access reader for an open shard file, suitable for training data loaders.

    Attributes:
        doc_ids: Ids of the shard's documents, in order.
        offsets: Token offset of each document within the shard, followed by the total token count.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        trailer_offset = file.size() - _TRAILER_BYTES
        trailer = struct.unpack(
            _TRAILER_FORMAT, file.read_at(_TRAILER_BYTES, trailer_offset)
        )
        code_bytes, vocab_size, num_docs, self._block_ids, magic = trailer
        if magic != MAGIC:
            raise ValueError("Not a token shard, or one that was cut short")
        footer = file.read_at(trailer_offset - code_bytes, code_bytes)
        metadata = np.frombuffer(footer[vocab_size:], "<i8")
        self.doc_ids, token_counts, self._checkpoints = np.split(
            metadata, [num_docs, 2 * num_docs]
        )
        self.offsets = counts_to_offsets(token_counts)
        self._code = CanonicalCode(np.frombuffer(footer, np.uint8, vocab_size))
        self._file = file

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading and decoding only the blocks needed."""
        first_block, block_offset = divmod(start, self._block_ids)
        bit_offsets = self._checkpoints[first_block : -(-stop // self._block_ids) + 1]
        first_byte = int(bit_offsets[0]) // 8
        data = self._file.read_at(
            (int(bit_offsets[-1]) + 7) // 8 - first_byte, first_byte
        )
        decoded = self._code.decode(
            data, bit_offsets[:-1] - 8 * first_byte, self._block_ids
        )
        return decoded[block_offset : block_offset + stop - start]


def _tokenize(
    batches: Iterator[pa.RecordBatch], tokenizer: BroadcastTokenizer, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, max_bytes=BATCH_BYTES):
        ids, offsets = tokenizer.encode(batch["text"])
        terminated_ids = np.insert(ids, offsets[1:], end_id)
        byte_offsets = (offsets + np.arange(len(offsets))) * terminated_ids.itemsize
        packed = to_binary_array(terminated_ids, byte_offsets).cast(pa.binary())
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed})


def _count_token_ids(tokenized: DataFrame, tokenizer: BroadcastTokenizer) -> np.ndarray:
    """Count occurrences of each token id. Collects at most one row per vocabulary id."""
    vocab_size = tokenizer.id_count
    id_type = tokenizer.id_type

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(vocab_size, np.int64)
        for batch in sliced(batches, "ids"):
            local_counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(id_type), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(local_counts), "uses": local_counts[local_counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id bigint, uses bigint"
    )
    counts = np.zeros(vocab_size, np.int64)
    for token_id, count in partial_counts.groupBy("id").sum("uses").collect():
        counts[token_id] = count
    return counts


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    lengths: np.ndarray,
    id_type: np.dtype,
    layout: ShardFormat,
) -> Iterator[pa.RecordBatch]:
    code = CanonicalCode(lengths)
    partition_id = TaskContext.get().partitionId()
    slices = sliced(batches, "ids", min(layout.shard_bytes, 256 * 1024))
    for shard_index, first_batch in enumerate(slices):
        filename = (
            f"shard-{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.tokens"
        )
        shard_batches = _take_up_to_bytes(
            layout.shard_bytes, itertools.chain([first_batch], slices)
        )
        with create_file(*resolve(f"{folder}/{filename}")) as sink:
            token_counts = _write_shard(
                sink, shard_batches, code, id_type, layout.block_ids
            )
        location = {
            "part": np.int32([partition_id]),
            "number": np.int32([shard_index]),
            "file": [filename],
        }
        yield pa.record_batch(
            location
            | {"n_documents": [len(token_counts)], "n_tokens": [token_counts.sum()]}
        )


def _take_up_to_bytes(
    max_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches until their total size reaches ``max_bytes``, leaving the rest unconsumed."""
    for batch in batches:
        yield batch
        max_bytes -= batch.nbytes
        if max_bytes <= 0:
            return


def _write_shard(
    sink: pa.NativeFile,
    batches: Iterable[pa.RecordBatch],
    code: CanonicalCode,
    id_type: np.dtype,
    ids_per_block: int,
) -> np.ndarray:
    """Stream documents into one shard file and return each document's token count."""
    doc_ids, token_counts, checkpoints = [], [], []
    ids_written = bits_written = partial_byte = 0
    for batch in batches:
        data, byte_offsets = flatten_bytes(batch["ids"])
        encoded, bit_offsets = code.encode(data.view(id_type), bits_written % 8)
        encoded[0] |= partial_byte
        whole_bytes = bit_offsets[-1] // 8
        sink.write(encoded[:whole_bytes])
        partial_byte = int(encoded[whole_bytes:].sum())

        bit_offsets += bits_written // 8 * 8
        checkpoints.append(
            bit_offsets[-ids_written % ids_per_block : -1 : ids_per_block].copy()
        )
        doc_ids.append(batch["doc_id"].to_numpy().copy())
        token_counts.append(np.diff(byte_offsets) // id_type.itemsize)
        ids_written = ids_written + len(bit_offsets) - 1
        bits_written = int(bit_offsets[-1])

    if bits_written % 8:
        sink.write(bytes([partial_byte]))
    token_counts = np.concatenate(token_counts)
    sink.write(code.lengths)
    sink.write(
        np.concatenate([*doc_ids, token_counts, *checkpoints, [bits_written]]).astype(
            "<i8"
        )
    )
    trailer = (
        (bits_written + 7) // 8,
        len(code.lengths),
        len(token_counts),
        ids_per_block,
        MAGIC,
    )
    sink.write(struct.pack(_TRAILER_FORMAT, *trailer))
    return token_counts


def _read_documents(
    batches: Iterator[pa.RecordBatch], folder: str, ids_per_read: int
) -> Iterator[pa.RecordBatch]:
    """Decode the documents that start within each split (a token range of one shard)."""
    for split in (row for batch in batches for row in batch.to_pylist()):
        with open_file(f"{folder}/{split['file']}") as file:
            shard = ShardReader(file)
            starts = shard.offsets[:-1]
            doc_start, doc_stop = np.searchsorted(
                starts, [split["first"], split["first"] + ids_per_read]
            )
            batch_starts = doc_start + np.flatnonzero(
                run_start_mask(starts[doc_start:doc_stop] // _IDS_PER_BATCH)
            )
            for start, stop in itertools.pairwise([*batch_starts, doc_stop]):
                offsets = shard.offsets[start : stop + 1]
                ids = shard.ids(offsets[0], offsets[-1]).astype("<u4", copy=False)
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[start:stop],
                        "start": split["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(ids, 4 * (offsets - offsets[0])).cast(
                            pa.binary()
                        ),
                    }
                )
