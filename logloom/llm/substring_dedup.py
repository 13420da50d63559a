"""Exact substring deduplication: remove every passage of a minimum length that repeats in a corpus.

Comparing all windows would shuffle one record per word. Instead, `recompression` assigns each
window an *anchor*: its highest interior symbol plus that symbol's context. Consecutive windows with
the same anchor form an *anchor span*, roughly one per eight words. There are three cases:

* A span with a unique anchor has no duplicate windows. This covers most of a corpus.
* A span that occurs elsewhere in full has only duplicate windows. This covers most duplicated text.
* The remaining spans lie at the boundaries of duplicated text. Their windows are compared
  individually, using one representative for all copies of a span.

Occurrences are never compared pairwise, and passages are only aggregated, never used as join keys,
so a passage that appears in a third of all documents costs no more than any other.
Two passages are considered equal if their 64-bit anchor and content fingerprints both match.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import (
    span_coverage_mask,
    group_sums,
    concat_ranges,
    run_start_mask,
)
from logloom.llm.documents import deduplicate_by_key, with_computed_columns
from logloom.llm.recompression import find_window_anchors
from logloom.llm.repeats import find_duplicate_records
from logloom.llm.words import SPANS_TYPE, RollingHash, WordBatch
from logloom.sources.scratch import materialize

# A word range [start, stop) in a document, with its anchor and content fingerprints.
_PASSAGE_DTYPE = np.dtype(
    [
        ("anchor", "i8"),
        ("content", "i8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("stop", "i4"),
    ]
)


def remove_duplicate_substrings(
    documents: DataFrame, window_words: int = 35
) -> DataFrame:
    """Remove duplicated passages from each document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans and the remaining ``text``.

    A word is removed if it is in a window of ``window_words`` consecutive words that also occurs
    elsewhere in the input, including in the same document or at an overlapping position. All
    occurrences are removed. Words are split on ASCII whitespace and compared without
    normalization; the remaining words keep their spacing.

    Null or empty text has no words and produces an empty string. Text shorter than the window is
    unchanged, and long text is searched in full. If rows share an id, the greatest row is kept.
    Rows with a null id and extra columns are ignored. Empty input produces empty output.
    """
    if window_words < 1:
        raise ValueError(f"A window needs at least one word, not {window_words}")
    texts = deduplicate_by_key(
        documents.selectExpr("CAST(doc_id AS bigint)", "CAST(text AS string)")
    )
    (text_bytes,) = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
    extract_spans = partial(_extract_anchor_spans, window_words=window_words)
    anchor_spans = find_duplicate_records(
        texts, extract_spans, _PASSAGE_DTYPE, text_bytes // window_words, ["anchor"]
    )
    anchor_spans = materialize(anchor_spans, "shared-anchors")

    location = F.struct("doc_id", "start", "stop")
    variants = anchor_spans.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(location).alias("place")
    )
    variants = materialize(variants, "variants")
    duplicate_windows = _find_duplicate_windows(texts, variants, window_words)
    # Swapping start and stop cancels a span's coverage, leaving only the duplicated anchor spans.
    reversed_spans = variants.filter("copies = 1").select(
        "place.doc_id", "place.stop", "place.start"
    )
    all_spans = (
        anchor_spans.union(duplicate_windows)
        .select("doc_id", "start", "stop")
        .union(reversed_spans)
    )

    spans_by_doc = all_spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")
    )
    result_schema = (
        f"n_words bigint, n_removed bigint, removed {SPANS_TYPE}, text string"
    )
    texts_with_spans = texts.join(spans_by_doc, "doc_id", "left")
    return with_computed_columns(
        texts_with_spans, result_schema, _remove_duplicate_spans, spans=F.col("spans")
    ).drop("spans")


def _find_duplicate_windows(
    texts: DataFrame, variants: DataFrame, window_words: int
) -> DataFrame:
    """Return the windows shared by distinct spans that have the same anchor."""
    variants = variants.select("anchor", "place.*")
    single_variant_anchors = (
        variants.groupBy("anchor")
        .agg(
            F.count("*").alias("variants"),
            *(F.min(c).alias(c) for c in ("doc_id", "start")),
        )
        .filter("variants = 1")
    )
    candidate_spans = (
        variants.join(single_variant_anchors, ["doc_id", "start"], "left_anti")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "stop", "anchor"))).alias(
                "spans"
            )
        )
    )
    return find_duplicate_records(
        texts.join(candidate_spans, "doc_id"),
        partial(_extract_windows, window_words=window_words),
        _PASSAGE_DTYPE,
        variants.count() * window_words // 4,
        ["content", "anchor"],
    )


def _extract_anchor_spans(
    batch: pa.RecordBatch, window_words: int
) -> dict[str, np.ndarray]:
    words = WordBatch(batch["text"])
    context_words = (window_words + 1) // 2
    hashes = words.hashes()
    window_starts = words.window_starts(window_words)
    anchors = find_window_anchors(hashes, window_words, context_words)[window_starts]
    run_starts = np.flatnonzero(run_start_mask(anchors))
    starts = window_starts[run_starts]
    widths = np.diff(run_starts, append=len(window_starts)) + window_words - 1

    rolling_hash = RollingHash(hashes)
    anchor_hashes = rolling_hash.of(anchors[run_starts], context_words)
    return _build_passage_records(
        batch, words, anchor_hashes, rolling_hash.of(starts, widths), starts, widths
    )


def _extract_windows(batch: pa.RecordBatch, window_words: int) -> dict[str, np.ndarray]:
    words = WordBatch(batch["text"])
    starts, stops = words.from_spans(batch["spans"])
    window_counts = stops - starts - window_words + 1
    anchor_hashes = np.repeat(
        batch["spans"].flatten().field("anchor").to_numpy(), window_counts
    )
    window_starts = concat_ranges(starts, window_counts)
    content_hashes = RollingHash(words.hashes()).of(window_starts, window_words)
    return _build_passage_records(
        batch, words, anchor_hashes, content_hashes, window_starts, window_words
    )


def _build_passage_records(
    batch: pa.RecordBatch,
    words: WordBatch,
    anchor_hashes: np.ndarray,
    content_hashes: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray | int,
) -> dict[str, np.ndarray]:
    doc_indices = words.text_of(starts)
    relative_starts = starts - words.offsets[doc_indices]
    return {
        "anchor": anchor_hashes.view(np.int64),
        "content": content_hashes.view(np.int64),
        "doc_id": batch["doc_id"].to_numpy()[doc_indices],
        "start": relative_starts,
        "stop": relative_starts + widths,
    }


def _remove_duplicate_spans(batch: pa.RecordBatch) -> dict:
    words = WordBatch(batch["text"])
    is_removed = span_coverage_mask(len(words), *words.from_spans(batch["spans"]))
    return {
        "n_words": words.counts,
        "n_removed": group_sums(is_removed, words.offsets),
        "removed": words.to_spans(is_removed),
        "text": words.without(is_removed),
    }
