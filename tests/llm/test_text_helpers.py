"""Tests for word splitting and hashing, duplicate record detection, and related helpers."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm import repeats
from logloom.llm.documents import sample_labelled_documents, deduplicate_by_key, sliced
from logloom.llm.words import RollingHash, WordBatch
from logloom.session import overridden
from tests.helpers import assert_same_rows, make_df, get_physical_plan
from tests.llm.corpora import make_documents_df, split_words

TEXTS = st.lists(
    st.none() | st.text("aab\x00é😀 \t\n", max_size=40), min_size=1, max_size=6
)


@given(TEXTS, st.integers(1, 3))
@settings(deadline=None)
def test_window_hashes_match_iff_words_match(texts, width):
    word_batch = WordBatch(pa.array(["sliced off", *texts], pa.string())[1:])
    words_by_doc = [split_words(text) for text in texts]
    assert word_batch.counts.tolist() == list(map(len, words_by_doc))

    windows = [
        tuple(words[i : i + width])
        for words in words_by_doc
        for i in range(len(words) - width + 1)
    ]
    hashes = (
        RollingHash(word_batch.hashes())
        .of(word_batch.window_starts(width), width)
        .tolist()
    )
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@given(TEXTS)
@settings(deadline=None)
def test_removing_words_preserves_remaining_text(texts):
    word_batch = WordBatch(pa.array(texts, pa.string()))
    remove_mask = np.array(
        ["b" in word for text in texts for word in split_words(text)], bool
    )
    expected = [
        re.sub(r"[^ \t\n]*b[^ \t\n]*[ \t\n]*", "", text or "") for text in texts
    ]
    assert word_batch.without(remove_mask).to_pylist() == expected


def test_batch_slices_are_size_bounded_without_splitting_texts():
    batch = pa.record_batch({"text": ["aa", None, "bb", "c" * 9, "d"]})
    slices = [
        batch_slice["text"].to_pylist() for batch_slice in sliced([batch], max_bytes=4)
    ]
    assert slices == [["aa", None, "bb"], ["c" * 9], ["d"]]


@pytest.mark.parametrize(
    "expected", [3000, 10**9], ids=["few ranges", "more ranges than keys"]
)
def test_finds_all_duplicates_and_spreads_hot_key_across_partitions(
    spark, monkeypatch, expected
):
    monkeypatch.setattr(repeats, "RECORDS_AT_ONCE", 200)
    texts = ["hot" if n % 3 == 0 else f"w{n % 2500}" for n in range(3000)]

    def extract_records(batch):
        hashes = WordBatch(batch["text"]).hashes().view(np.int64)
        return {"key": hashes, "doc_id": batch["doc_id"].to_numpy()}

    record_dtype = np.dtype([("key", "i8"), ("doc_id", "i8")])
    duplicates_df = repeats.find_duplicate_records(
        make_documents_df(spark, texts), extract_records, record_dtype, expected
    )
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        partition_by_doc = dict(
            duplicates_df.selectExpr("doc_id", "spark_partition_id()").collect()
        )
    text_counts = Counter(texts)
    assert sorted(partition_by_doc) == [
        n for n, text in enumerate(texts) if text_counts[text] > 1
    ]
    assert (
        max(
            Counter(
                partition
                for n, partition in partition_by_doc.items()
                if texts[n] == "hot"
            ).values()
        )
        < 400
    )


def test_deduplicate_by_key_shuffles_only_for_invalid_ids(spark):
    schema = "text string, doc_id bigint"
    assert "Exchange" not in get_physical_plan(
        deduplicate_by_key(make_df(spark, schema, [("a", 1), ("a", 2)]))
    )
    invalid_ids_df = make_df(
        spark, schema, [("a", 1), ("b", 1), (None, 1), ("c", None), (None, 2)]
    )
    with_map_df = invalid_ids_df.selectExpr("*", "map('length', length(text)) AS extra")
    assert_same_rows(
        deduplicate_by_key(with_map_df).drop("extra"), [("b", 1), (None, 2)]
    )


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    rows = [(0, 1), (1, None), (2, 1), (2, 0), (3, 7), (99, 1), (None, 0), (4, 0)]
    labels_df = make_df(spark, "doc_id bigint, label int", rows)
    documents_df = make_documents_df(spark, "abcde")
    sample_df = sample_labelled_documents(documents_df, labels_df, 10).drop("draw")
    assert_same_rows(sample_df, [("a", 1), ("c", 0), ("e", 0)])
    assert sample_labelled_documents(documents_df, labels_df, 2).count() == 2
