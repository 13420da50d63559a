"""Tests for benchmark contamination detection, checked against a brute-force n-gram search."""

from __future__ import annotations

import random
import re
from pathlib import Path

import numpy as np
import pytest

from logloom.llm.decontamination import (
    ContaminationRule,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from logloom.llm.words import RollingHash
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"

_rng = random.Random(7)
QUESTIONS = [
    random_text(_rng, length) for length in (40, 14, 13, 12, 3, 1, 30, 30, 30, 30, 30)
]
BENCHMARK = [
    *enumerate(QUESTIONS),
    (100, QUESTIONS[2]),
    (0, "ÉMILE 😀"),
    (None, "two"),
    (12, "?!"),
]
BENCHMARK += [(13, None), (1, QUESTIONS[1])]
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ".join(QUESTIONS).upper().replace(" ", ",\n"),
    f"{random_text(_rng, 100_000, 50)} {QUESTIONS[0]}",
    *(f"{QUESTIONS[2]} {'filler ' * count}" for count in (247, 248)),
    *(
        f"{random_text(_rng, n)} {apply_random_edits(_rng, _rng.choice(QUESTIONS), n % 3)}"
        for n in range(120)
    ),
]


def expected_contamination(texts):
    def extract_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    items_by_ngram = {}
    for item_id, words in (
        (item_id, extract_words(text)) for item_id, text in BENCHMARK
    ):
        for i in range(max(len(words) - 12, 1) if words else 0):
            item_key = "" if item_id is None else str(item_id)
            items_by_ngram.setdefault(tuple(words[i : i + 13]), set()).add(item_key)

    for doc_id, words in enumerate(map(extract_words, texts)):
        hit_positions, item_ids = set(), set()
        for width in set(map(len, items_by_ngram)):
            for i in range(len(words) - width + 1):
                if matched_items := items_by_ngram.get(tuple(words[i : i + width])):
                    hit_positions.update(range(i, i + width))
                    item_ids |= matched_items
        yield doc_id, len(words), len(hit_positions), sorted(item_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def run_contamination_scan(docs_df, rule=ContaminationRule()):
    result_df = find_contamination(
        docs_df, make_df(docs_df.sparkSession, ITEM_SCHEMA, BENCHMARK), rule
    )
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    return sorted(map(tuple, result_df.select(*columns).collect()))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 600])
def test_single_and_multi_pass_scans_match_brute_force(spark, broadcast_bytes):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, TEXTS), "hits", "item_ids", "n_hit"
    )
    actual = run_contamination_scan(
        docs_df.union(docs_df), ContaminationRule(broadcast_bytes=broadcast_bytes)
    )
    assert actual == sorted(2 * list(expected_contamination(TEXTS)))


def test_multi_pass_scan_leaves_one_copy_of_documents_on_disk(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("scanned-*"))
    run_contamination_scan(
        make_documents_df(spark, TEXTS[:3]), ContaminationRule(broadcast_bytes=400)
    )
    assert len(set(checkpoint_dir.glob("scanned-*")) - before) == 1


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    original_hash = RollingHash.of
    monkeypatch.setattr(
        RollingHash, "of", lambda *args: original_hash(*args) & np.uint64(7)
    )
    assert run_contamination_scan(make_documents_df(spark, TEXTS[-60:])) == list(
        expected_contamination(TEXTS[-60:])
    )


def test_removes_contaminated_documents_or_spans(spark):
    texts = ["Q: What is 2+2? A: Four.", "What is love?", None]
    result_df = find_contamination(
        make_documents_df(spark, texts),
        make_df(spark, ITEM_SCHEMA, [(1, "what is 2 2")]),
    )
    assert_same_rows(
        drop_contaminated(result_df).select("doc_id", "text"),
        list(enumerate(texts))[1:],
    )
    assert_same_rows(
        remove_contaminated_spans(result_df).select("text"),
        [("Q: A: Four.",), (texts[1],), ("",)],
    )


def test_handles_empty_benchmark_or_corpus(spark):
    result_df = find_contamination(
        make_documents_df(spark, ["a b"]), make_df(spark, ITEM_SCHEMA, [])
    )
    assert_same_rows(
        result_df.select("n_words", "n_hit", "contaminated"), [(2, 0, False)]
    )
    assert run_contamination_scan(make_documents_df(spark, [])) == []
