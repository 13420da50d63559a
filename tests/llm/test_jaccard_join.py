"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from fractions import Fraction

import pyarrow as pa
import pytest

from logloom.llm import jaccard_join
from logloom.llm.jaccard_join import (
    drop_near_duplicates,
    similar_groups,
    find_similar_pairs,
)
from logloom.llm.shingles import SimilarityConfig, part_keys
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_duplicate_and_null_ids,
    with_conflicting_columns,
    split_words,
)

STRICT_THRESHOLD = SimilarityConfig(3, Fraction(9, 10))


def shingle_sets(texts, width):
    word_lists = (split_words(ascii_lower(text)) for text in texts)
    return [
        frozenset(
            tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1)) if w
        )
        for w in word_lists
    ]


def brute_force_pairs(sets, threshold):
    for (a, set_a), (b, set_b) in itertools.combinations(enumerate(sets), 2):
        overlap = len(set_a & set_b)
        union = len(set_a) + len(set_b) - overlap
        if overlap and overlap >= threshold * union:
            yield a, b, overlap / union


def make_corpus(seed: int) -> list[str | None]:
    """Build near-threshold clusters at size-band boundaries, a long chain and a common passage."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one two"]
    for length in (4, 9, 12, 17, 33, 66, 130, 258):
        original = random_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(2 + length // 30))
            for _ in range(12)
        ]
        texts += [
            f"{original} {random_text(rng, n)}" for n in (length // 9, length // 4)
        ]
    cluster_base = random_text(rng, 100)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 20_000)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randrange(4)) for _ in range(150)
    ]
    texts += [f"{passage} {random_text(rng, rng.randrange(30))}" for _ in range(60)]
    texts += [long_text, apply_random_edits(rng, long_text, 100), random_text(rng, 150)]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    rng.shuffle(texts)
    return texts


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 6)


@pytest.mark.parametrize("threshold", ["1/3", "4/5", "9/10", "1"])
def test_similar_pairs_share_required_number_of_join_keys(threshold):
    rng = random.Random(3)
    config = SimilarityConfig(1, Fraction(threshold))
    texts = [
        random_text(rng, rng.randrange(40), rng.choice([3, 9, 18])) for _ in range(300)
    ]
    key_columns = part_keys(
        pa.record_batch({"doc_id": range(300), "text": texts}), config
    )
    keys, min_shared = defaultdict(set), {}
    for key, doc_id, band, count in zip(
        *(column.tolist() for column in key_columns.values())
    ):
        keys[doc_id, band].add(key)
        min_shared[doc_id, band] = count

    sets = shingle_sets(texts, 1)
    for a, b, _ in brute_force_pairs(sets, config.threshold):
        band = max(len(sets[a]), len(sets[b])).bit_length()
        assert len(keys[a, band] & keys[b, band]) >= max(
            min_shared[a, band], min_shared[b, band]
        )


@pytest.mark.parametrize("resemblance", [STRICT_THRESHOLD, SimilarityConfig()])
def test_groups_match_brute_force_connected_components(
    spark, small_blocks, resemblance
):
    texts = make_corpus(resemblance.shingle_words)
    sets, component_ids = shingle_sets(texts, resemblance.shingle_words), list(
        range(len(texts))
    )
    for a, b, _ in brute_force_pairs(sets, resemblance.threshold):
        low, high = sorted([component_ids[a], component_ids[b]])
        component_ids = [low if old == high else old for old in component_ids]

    docs_df = with_conflicting_columns(
        with_duplicate_and_null_ids(make_documents_df(spark, texts)),
        "band",
        "n_shingles",
        "group",
    )
    expected = zip(range(len(texts)), map(len, sets), component_ids)
    assert_same_rows(similar_groups(docs_df, resemblance), expected)


def test_star_shaped_cluster_avoids_all_pairs_comparison(
    spark, small_blocks, monkeypatch
):
    rng = random.Random(5)
    original = random_text(rng, 300).split()
    texts = []
    for doc_id in range(200):
        edit_positions = rng.sample(range(300), 0 if doc_id == 77 else 4)
        texts.append(
            " ".join(
                f"x{doc_id}" if n in edit_positions else w
                for n, w in enumerate(original)
            )
        )

    remaining_counts = []
    original_fn = jaccard_join._outside_largest_group

    def spy(*args):
        members_df = original_fn(*args)
        remaining_counts.append(members_df.count())
        return members_df

    monkeypatch.setattr(jaccard_join, "_outside_largest_group", spy)
    groups_df = similar_groups(make_documents_df(spark, texts), STRICT_THRESHOLD)
    assert_same_rows(groups_df.select("component_id"), [(0,)] * 200)
    assert remaining_counts == [0]


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, small_blocks):
    texts = make_corpus(0)
    sets = shingle_sets(texts, 3)
    representatives = [
        sets.index(shingles) if shingles else n for n, shingles in enumerate(sets)
    ]
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, texts), STRICT_THRESHOLD
    )
    assert_same_rows(
        members_df.select("doc_id", "representative"), enumerate(representatives)
    )
    expected = [
        pair
        for pair in brute_force_pairs(sets, STRICT_THRESHOLD.threshold)
        if set(pair[:2]) <= set(representatives)
    ]
    assert_same_rows(pairs_df, expected)


def test_threshold_is_inclusive_and_first_row_is_kept_unchanged(spark):
    texts = [
        "a b c d e f g h",
        "A B C D E F G H i",
        "s t u v w x y",
        "s t u v w x y z",
        None,
        None,
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, texts), "component_id")
    )
    assert_same_rows(
        deduped_df, [(n, texts[n], "clutter", "clutter") for n in (0, 2, 3, 4, 5)]
    )


def test_empty_input_returns_empty_output(spark):
    assert similar_groups(make_documents_df(spark, [])).isEmpty()
