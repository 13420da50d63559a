"""Detect benchmark n-grams in training documents and remove the matching spans or documents.

Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased, so
matching ignores case, punctuation and whitespace.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from logloom.llm.arrays import (
    span_coverage_mask,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
)
from logloom.llm.documents import with_computed_columns
from logloom.llm.words import NON_ALPHANUMERIC, SPANS_TYPE, RollingHash, WordBatch
from logloom.sources.scratch import RollingMaterializer

_FILTER_BITS = 22


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for contamination detection.

    Attributes:
        window_words: N-gram length in words. A shorter benchmark item is matched as one n-gram.
        min_share: A document is contaminated if matches cover at least this fraction of its words.
        broadcast_bytes: Maximum benchmark text to index and broadcast at once. A larger benchmark
            is split into chunks at item boundaries, and each chunk costs a pass over the documents.
    """

    window_words: int = 13
    min_share: Fraction = Fraction(1, 20)
    broadcast_bytes: int = 16 * 1024 * 1024


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Add each document's n-gram overlap with ``benchmark_df`` (``item_id``, ``text``).

    ``hits`` holds the word spans covered by any matching n-gram, and ``n_hit`` counts those words
    out of ``n_words``. ``item_ids`` lists the matching benchmark items, sorted as strings.
    ``contaminated`` is the result of applying ``rule``. Hash matches are verified word by word.

    Each row is evaluated independently on its full ``text``, so document IDs are ignored and
    duplicate rows are preserved. A null or empty text has no words, in either input. Items with the
    same ID count as one, and a null ID becomes the empty string. Existing columns with the output
    names are replaced. An empty benchmark flags nothing, and empty input produces empty output.
    """
    result_schema = f"n_words bigint, hits {SPANS_TYPE}, item_ids array<string>"
    prior_matches = {
        "hits": F.lit(None).cast(SPANS_TYPE),
        "item_ids": F.array().cast("array<string>"),
    }
    materializer = RollingMaterializer("scanned")
    for chunk_number, items in enumerate(
        _split_benchmark(benchmark_df, rule.broadcast_bytes)
    ):
        if chunk_number:
            documents_df = materializer(documents_df)
            prior_matches = {name: F.col(name) for name in prior_matches}
        index = documents_df.sparkSession.sparkContext.broadcast(
            _build_ngram_index(items, rule.window_words)
        )
        documents_df = with_computed_columns(
            documents_df,
            result_schema,
            partial(_scan_batch, shared=index),
            **prior_matches,
        )

    n_hit, min_share = F.col("n_hit"), rule.min_share
    meets_threshold = (
        n_hit * min_share.denominator >= F.col("n_words") * min_share.numerator
    )
    return documents_df.withColumn(
        "n_hit",
        F.expr("aggregate(hits, 0L, (so_far, hit) -> so_far + hit.stop - hit.start)"),
    ).withColumn("contaminated", (n_hit > 0) & meets_threshold)


def drop_contaminated(scanned_df: DataFrame) -> DataFrame:
    """Drop contaminated rows from `find_contamination` output, leaving other texts unchanged."""
    return scanned_df.filter(~F.col("contaminated"))


def remove_contaminated_spans(scanned_df: DataFrame) -> DataFrame:
    """Remove the ``hits`` spans from ``text`` in `find_contamination` output.

    All rows are retained, and a null text becomes empty.
    """

    def remove_spans(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        words = WordBatch(batch["text"], NON_ALPHANUMERIC)
        return {
            "text": words.without(
                span_coverage_mask(len(words), *words.from_spans(batch["hits"]))
            )
        }

    return with_computed_columns(
        scanned_df, "text string", remove_spans, hits=F.col("hits")
    )


def _split_benchmark(benchmark_df: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Yield one or more chunks of items, each at most ``max_bytes`` or a single oversized item."""
    items_df = benchmark_df.selectExpr(
        "coalesce(CAST(item_id AS string), '') AS item_id", "CAST(text AS binary)"
    ).filter("octet_length(text) > 0")
    chunk, chunk_bytes = [], 0
    for item in items_df.toLocalIterator():
        item_bytes = len(item.item_id) + len(item.text)
        if chunk and chunk_bytes + item_bytes > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(item)
        chunk_bytes += item_bytes
    yield chunk


def _build_ngram_index(items: list[Row], window_words: int) -> dict:
    """Build an index of the items' words, with a hash set of distinct n-grams per n-gram length."""
    texts = pa.array([item.text for item in items], pa.large_binary())
    words = WordBatch(texts, NON_ALPHANUMERIC, lower=True)
    rolling_hash = RollingHash(words.hashes())
    word_array = words.take(np.arange(len(words)))
    widths = np.minimum(words.counts, window_words)
    hash_sets = {}
    for width in np.unique(widths[widths > 0]).tolist():
        starts = concat_ranges(
            words.offsets[:-1], np.where(widths == width, words.counts - width + 1, 0)
        )
        hashes = rolling_hash.of(starts, width)
        order = np.argsort(hashes)
        starts, hashes = starts[order], hashes[order]

        is_new = run_start_mask(hashes)
        dup_indices = np.flatnonzero(~is_new)
        is_new[dup_indices] = ~_windows_equal(
            word_array, starts[dup_indices], word_array, starts[dup_indices - 1], width
        )
        filter_bits = np.zeros(1 << _FILTER_BITS, bool)
        filter_bits[hashes >> (64 - _FILTER_BITS)] = True
        offsets = np.append(np.flatnonzero(is_new), len(starts))
        hash_sets[width] = {
            "filter": np.packbits(filter_bits, bitorder="little"),
            "hashes": hashes[is_new],
            "starts": starts[is_new],
            "items": pa.LargeListArray.from_arrays(offsets, words.text_of(starts)),
        }
    item_ids = pa.array([item.item_id for item in items], pa.string())
    return {"item_ids": item_ids, "words": word_array, "hash_sets": hash_sets}


def _scan_batch(batch: pa.RecordBatch, shared: Broadcast) -> dict:
    """Match a batch against one benchmark chunk and merge with earlier hits and item IDs."""
    index = shared.value
    words = WordBatch(batch["text"], NON_ALPHANUMERIC, lower=True)
    rolling_hash = RollingHash(words.hashes())
    spans = [words.from_spans(batch["hits"])]
    item_ids = list(map(set, batch["item_ids"].to_pylist()))
    for width, hash_set in index["hash_sets"].items():
        starts = words.window_starts(width)
        probe_indices, ngram_indices = _probe_hash_set(
            hash_set, rolling_hash.of(starts, width)
        )
        starts = starts[probe_indices]
        is_match = _windows_equal(
            words, starts, index["words"], hash_set["starts"][ngram_indices], width
        )
        starts = starts[is_match]
        ngram_indices = ngram_indices[is_match]
        spans.append((starts, starts + width))

        doc_indices, counts = np.unique(words.text_of(starts), return_counts=True)
        for doc_index, doc_ngrams in zip(
            doc_indices, np.split(ngram_indices, counts_to_offsets(counts)[1:])
        ):
            item_indices = (
                hash_set["items"].take(np.unique(doc_ngrams)).flatten().unique()
            )
            item_ids[doc_index].update(index["item_ids"].take(item_indices).to_pylist())

    hits = words.to_spans(
        span_coverage_mask(len(words), *map(np.concatenate, zip(*spans)))
    )
    return {
        "n_words": words.counts,
        "hits": hits,
        "item_ids": list(map(sorted, item_ids)),
    }


def _probe_hash_set(
    hash_set: dict, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``hashes`` and into ``hash_set`` of all pairs with equal hashes."""
    slots = (hashes >> (64 - _FILTER_BITS)).view(np.int64)
    candidates = np.flatnonzero(hash_set["filter"][slots >> 3] >> (slots & 7) & 1)
    lower_bounds = np.searchsorted(hash_set["hashes"], hashes[candidates])
    counts = (
        np.searchsorted(hash_set["hashes"], hashes[candidates], side="right")
        - lower_bounds
    )
    return np.repeat(candidates, counts), concat_ranges(lower_bounds, counts)


def _windows_equal(
    words: WordBatch | pa.Array,
    starts: np.ndarray,
    other_words: pa.Array,
    other_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Compare n-grams at ``starts`` in ``words`` with ``other_starts`` in ``other_words``."""
    all_equal = np.ones(len(starts), bool)
    for offset in range(width if len(starts) else 0):
        word_equal = pc.equal(
            words.take(starts + offset), other_words.take(other_starts + offset)
        )
        all_equal &= word_equal.to_numpy(zero_copy_only=False)
    return all_equal
