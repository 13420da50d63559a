"""Tests for the quality classifiers: rules with boosted trees, and compression dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from logloom.llm.boosting import BoostingParams, fit_forest
from logloom.llm.compression_classifier import fit_classifier, score_quality
from logloom.llm.quality_rules import fit_quality_trees, evaluate_quality
from logloom.llm.queries import compression_scores, read_quality_labels, read_table
from tests.helpers import assert_same_rows, make_df, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_duplicate_and_null_ids,
    with_conflicting_columns,
    split_words,
)

LABEL_SCHEMA = "doc_id bigint, label int"


def expected_base_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    counts = len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text or ""))
    return (
        *counts,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
        not failed,
    )


def test_statistics_and_base_rules_match_reference(spark):
    rng = random.Random(2)
    fragments = [
        "a",
        "b#",
        "<é>",
        "a-word-of-many-letters",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(300)]
    boundary_texts = [
        f"a b c d e {random_text(rng, n_filler)} a b c d e" for n_filler in (39, 40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        random_text(rng, 9),
        random_text(rng, 10),
        random_text(rng, 150_000, 12),
    ]

    df = with_conflicting_columns(make_documents_df(spark, texts), "n_words", "kept")
    evaluated_df = evaluate_quality(
        df, fit_quality_trees(df, make_df(spark, LABEL_SCHEMA, []))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    expected = [(n, *expected_base_statistics(text)) for n, text in enumerate(texts)]
    assert_same_rows(
        evaluated_df.select("doc_id", *count_cols, "base_failed", "kept"), expected
    )
    assert get_physical_plan(evaluated_df.where("kept")).count("ArrowEvalPython") == 1


def test_trees_enforce_monotonic_constraints_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    feature_effects = np.sin(12 * features) + features * [2, -2, 0]
    labels = (feature_effects.sum(axis=1) > 0).astype(int)
    forest = fit_forest(features, labels, [1, -1, 0], BoostingParams(trees=30, depth=4))

    def prob_deltas(feature: int) -> np.ndarray:
        perturbed = features + np.eye(3)[feature] * rng.random((len(features), 1)) / 4
        return forest.probabilities(perturbed) - forest.probabilities(features)

    assert (
        prob_deltas(0).min() >= 0 < prob_deltas(0).max()
        and prob_deltas(1).max() <= 0 > prob_deltas(1).min()
    )
    assert prob_deltas(2).min() < -0.1 and prob_deltas(2).max() > 0.1
    unconstrained = fit_forest(features[:3000], labels[:3000], [0, 0, 0])
    assert (
        np.mean((unconstrained.probabilities(features[3000:]) >= 0.5) == labels[3000:])
        > 0.92
    )


def test_trees_reject_held_out_low_quality_documents_that_pass_base_rules(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    corpus_df = read_table(spark, data_dir, "documents")
    labels_df = read_quality_labels(spark, data_dir)
    evaluated_df = evaluate_quality(
        corpus_df, fit_quality_trees(corpus_df, labels_df.where("doc_id % 2 = 0"))
    )
    held_out_df = evaluated_df.where("NOT base_failed").join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.selectExpr("label", "int(kept) k")
        .groupBy("label")
        .avg("k")
        .collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_compression_scores_are_accurate_and_calibrated_on_held_out_rows(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    scored_df = compression_scores(spark, data_dir).where("held_out")
    predictions = scored_df.join(
        read_quality_labels(spark, data_dir), "doc_id"
    ).toPandas()
    recalls = (
        (predictions.predicted == predictions.label).groupby(predictions.label).mean()
    )
    assert recalls[1] > 0.98 and recalls[0] > 0.85
    assert abs(predictions.score.mean() - predictions.label.mean()) < 0.02


@pytest.mark.parametrize(
    "labels", [[], [(8, 1), (9, 1)], [(0, 0), (1, 1)], [(7, 0), (8, 1)]]
)
def test_scores_edge_case_texts_with_degenerate_labels(spark, labels):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(random.Random(n), n) for n in (200, 300, 200_000)),
    ]
    df = with_conflicting_columns(
        with_duplicate_and_null_ids(make_documents_df(spark, texts)),
        "score",
        "label",
        "draw",
    )
    classifier = fit_classifier(df, make_df(spark, LABEL_SCHEMA, labels))
    scored_rows = score_quality(df, classifier).collect()
    assert len(scored_rows) == len(texts) + 4
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(texts) - 1


def test_empty_input_returns_empty_output(spark):
    empty_df = make_documents_df(spark, [])
    labels_df = make_df(spark, LABEL_SCHEMA, [(1, 1)])
    assert evaluate_quality(empty_df, fit_quality_trees(empty_df, labels_df)).isEmpty()
    assert score_quality(empty_df, fit_classifier(empty_df, labels_df)).isEmpty()
