"""Tests for substring deduplication, checked against a brute-force count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm.arrays import mix_hash
from logloom.llm.recompression import find_window_anchors
from logloom.llm.substring_dedup import remove_duplicate_substrings
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_duplicate_and_null_ids,
    with_conflicting_columns,
    split_words,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=60)


@given(st.lists(st.integers(0, 3), min_size=35, max_size=35), SEQUENCES, SEQUENCES)
@settings(deadline=None, max_examples=300)
def test_window_anchor_is_independent_of_context(window, prefix, suffix):
    standalone_anchor = find_window_anchors(mix_hash(np.array(window)), 35, 18)[0]
    embedded_anchor = find_window_anchors(
        mix_hash(np.array(prefix + window + suffix)), 35, 18
    )[len(prefix)]
    assert embedded_anchor - len(prefix) == standalone_anchor <= 35 - 18


def test_anchor_density_is_about_one_per_eight_windows():
    anchors = find_window_anchors(mix_hash(np.arange(100_000)), 35, 18)
    assert len(np.unique(anchors)) == pytest.approx(100_000 / 8, rel=0.05)


@pytest.mark.parametrize("width", [35, 2, 50])
def test_removes_exactly_the_words_in_duplicate_windows(spark, width):
    rng = random.Random(width)
    hot_passage = random_text(rng, 3 * width)
    long_text = random_text(rng, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[-4000:],
        *(random_text(rng, 400, 2) for _ in range(10)),
    ]
    for n in range(90):
        texts.append(
            f"{random_text(rng, n % 9)} {apply_random_edits(rng, hot_passage, n % 3)} {random_text(rng, n % 5)}"
        )
    for length in range(max(width - 2, 1), width + 4):
        passage = random_text(rng, length)
        intra_doc_passage = random_text(rng, length)
        texts += [
            passage,
            f"{random_text(rng, 30)}\n{passage}\t {random_text(rng, 7)}",
            f"{intra_doc_passage} x {intra_doc_passage}",
        ]
        texts += [f"run{length} " * length, f"tick{length} tock " * (length // 2)]

    words_by_doc = [split_words(text) for text in texts]
    windows_by_doc = [
        [" ".join(w[i : i + width]) for i in range(len(w) - width + 1)]
        for w in words_by_doc
    ]
    window_counts = Counter(window for windows in windows_by_doc for window in windows)
    expected = []
    for doc_id, (words, windows) in enumerate(zip(words_by_doc, windows_by_doc)):
        removed_positions = {
            i + k
            for i, window in enumerate(windows)
            if window_counts[window] > 1
            for k in range(width)
        }
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected.append((doc_id, len(words), len(removed_positions), remaining_text))

    df = with_conflicting_columns(
        with_duplicate_and_null_ids(make_documents_df(spark, texts)),
        "spans",
        "anchor",
        "n_words",
    )
    actual = remove_duplicate_substrings(df, width).collect()
    assert_same_rows(
        [(*row[:3], " ".join(split_words(row.text))) for row in actual], expected
    )


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    deduped_df = remove_duplicate_substrings(
        make_documents_df(spark, ["x\n\na b  c y\tz", "A b c a b c"]), 3
    )
    expected = [([(1, 4)], "x\n\ny\tz"), ([(3, 6)], "A b c ")]
    assert [(row.removed, row.text) for row in sorted(deduped_df.collect())] == expected


def test_doc_id_is_the_only_join_key(spark):
    plan = get_physical_plan(
        remove_duplicate_substrings(make_documents_df(spark, ["a b c", "a b d"]), 2)
    )
    assert set(re.findall(r"(?:Join |Left keys \[\d+\]: )\[(\w+)#", plan)) == {"doc_id"}


def test_empty_input_returns_empty_output(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).isEmpty()
