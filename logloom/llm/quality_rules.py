"""Filter low-quality documents with two heuristic rules and boosted trees over text statistics."""

from __future__ import annotations

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logloom.llm.arrays import span_coverage_mask, group_sums, mix_hash, run_start_mask
from logloom.llm.boosting import BoostingParams, Forest, fit_forest
from logloom.llm.documents import sample_labelled_documents, with_computed_columns
from logloom.llm.words import RollingHash, WordBatch

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

STATISTICS_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, n_lines bigint, n_capitals bigint, n_digits bigint,
    n_punctuation bigint"""

# Model features as (numerator, denominator, monotonic constraint on the quality score).
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 1),
    ("n_symbols", "word_chars", -1),
    ("n_punctuation", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
)

_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add the `STATISTICS_SCHEMA` columns, computed over each full ``text``.

    Words are split on ASCII whitespace. ``word_chars`` counts code points in words, and
    ``n_symbols`` counts those in `SYMBOLS`. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any
    5-gram that occurs more than once in the text.
    """
    return with_computed_columns(
        documents, STATISTICS_SCHEMA, lambda batch: _compute_statistics(batch["text"])
    )


def fit_quality_trees(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train boosted trees on at most ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for good). Statistics are collected to the driver,
    but texts are not. If there are no labels, the model rejects nothing.
    """
    sample = with_statistics(
        sample_labelled_documents(documents, labels, sample_rows)
    ).drop("text")
    table = sample.toArrow().sort_by("draw")
    columns = {name: table[name].to_numpy() for name in table.column_names}
    monotone_constraints = [constraint for _, _, constraint in FEATURES]
    return fit_forest(
        _build_feature_matrix(columns), columns["label"], monotone_constraints, params
    )


def evaluate_quality(
    documents: DataFrame,
    forest: Forest,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the `STATISTICS_SCHEMA` columns, ``base_failed``, ``kept`` and the model's ``score``.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated 5-grams. It is kept if it passes the rules and scores
    at least ``min_score``. Each row is evaluated independently on its full text, so ids are ignored
    and duplicate rows are preserved. Null or empty texts get zero counts and fail. Existing columns
    with the same names are overwritten. Empty input gives empty output.
    """

    def evaluate_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        stats = _compute_statistics(batch["text"])
        is_repetitive = (
            100 * stats["n_repeat_words"] > max_repeat_percent * stats["n_words"]
        )
        base_failed = (stats["n_words"] < min_words) | is_repetitive
        score = forest.probabilities(_build_feature_matrix(stats))
        is_kept = ~base_failed & (score >= min_score)
        return stats | {"base_failed": base_failed, "kept": is_kept, "score": score}

    result_schema = "base_failed boolean, kept boolean, score double"
    return with_computed_columns(
        documents, f"{STATISTICS_SCHEMA}, {result_schema}", evaluate_batch
    )


def _build_feature_matrix(stats: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            stats[numerator] / np.maximum(stats.get(denominator, 1), 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = WordBatch(texts)
    word_bytes = group_sums(words.stops - words.starts, words.offsets)
    n_lines, n_distinct_lines = _count_lines(words)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - words.count_bytes(_UTF8_CONTINUATIONS),
        "n_symbols": words.count_bytes(SYMBOLS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_capitals": words.count_bytes(string.ascii_uppercase.encode()),
        "n_digits": words.count_bytes(string.digits.encode()),
        "n_punctuation": words.count_bytes(string.punctuation.encode()),
    }


def _count_lines(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    stops = np.flatnonzero(words.bytes_among(b"\n"))
    starts = np.append(0, stops[:-1] + 1)
    has_word = np.diff(np.searchsorted(words.starts, stops), prepend=0) > 0
    starts, stops = starts[has_word], stops[has_word]
    text_indices = np.searchsorted(words.text_offsets, starts, side="right") - 1
    _, first_indices = np.unique(
        mix_hash(words.hash_bytes(starts, stops), text_indices), return_index=True
    )
    n_texts = len(words.counts)
    return np.bincount(text_indices, minlength=n_texts), np.bincount(
        text_indices[first_indices], minlength=n_texts
    )


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    window_hashes = RollingHash(mix_hash(words.hashes(), text_indices)).of(
        starts, REPEAT_WINDOW
    )
    order = np.argsort(window_hashes)
    is_run_start = run_start_mask(window_hashes[order])
    repeat_starts = starts[order[~(is_run_start & np.append(is_run_start, True)[1:])]]
    return group_sums(
        span_coverage_mask(len(words), repeat_starts, repeat_starts + REPEAT_WINDOW),
        words.offsets,
    )
