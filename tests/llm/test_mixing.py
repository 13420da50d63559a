"""Tests for temperature mixing: the exponent satisfies its targets and samples match the weights."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from logloom.llm.mixing import MixTarget, mix_sources, resample
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import with_duplicate_and_null_ids, with_conflicting_columns

SCHEMA = "doc_id bigint, source string, text string"
MAX_DOC_TOKENS = 20

_rng = random.Random(6)
SOURCES = ["hot"] * 1500 + ["middling"] * 300 + [None] * 100 + ["rare"] * 20
ROWS = [
    (n, source, "word " * _rng.randint(1, MAX_DOC_TOKENS))
    for n, source in enumerate(SOURCES)
]
TOKENS_BY_SOURCE = (
    pd.Series([len(text.split()) for *_, text in ROWS])
    .groupby(list(map(str, SOURCES)))
    .sum()
)


def sample_mixture(df, **target_kwargs) -> pd.DataFrame:
    mix = (
        mix_sources(df, MixTarget(block_tokens=150, **target_kwargs))
        .toPandas()
        .fillna("None")
    )
    return mix.sort_values(["source", "position"], ignore_index=True)


def weights_at(exponent: float) -> pd.Series:
    return TOKENS_BY_SOURCE**exponent / (TOKENS_BY_SOURCE**exponent).sum()


def entropy_at(exponent: float) -> float:
    return -(weights_at(exponent) * np.log2(weights_at(exponent))).sum()


def test_mixture_matches_target_entropy_regardless_of_partitioning(spark, small_slices):
    df = make_df(spark, SCHEMA, [*ROWS, (-1, "mute", None), (-2, "hot", " \n")])
    mix = sample_mixture(df, entropy_bits=1.6, max_epochs=50, budget=30_000)
    exponent = mix.exponent[0]
    assert entropy_at(exponent) == pytest.approx(1.6, abs=1e-5)

    for source, group in mix.groupby("source"):
        assert group.weight.iloc[0] == pytest.approx(weights_at(exponent)[source])
        assert (
            abs(group.n_tokens.sum() - 30_000 * group.weight.iloc[0])
            <= MAX_DOC_TOKENS / 2 + 1
        )
        assert (group.n_tokens.cumsum() - group.n_tokens == group.position).all()
        assert (group.epoch == group.position // TOKENS_BY_SOURCE[source]).all()
    assert (
        set(mix.source) == set(TOKENS_BY_SOURCE.index)
        and not mix.duplicated(["doc_id", "epoch"]).any()
    )
    first_epoch, second_epoch = (
        list(mix.query(f"source == 'rare' and epoch == {n}").doc_id) for n in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)

    dirty_df = with_conflicting_columns(
        with_duplicate_and_null_ids(df).repartition(5), "key", "block", "n_tokens"
    )
    dirty_mix = sample_mixture(dirty_df, entropy_bits=1.6, max_epochs=50, budget=30_000)
    pd.testing.assert_frame_equal(dirty_mix, mix)


def test_max_epochs_limits_flattening(spark):
    mix = sample_mixture(make_df(spark, SCHEMA, ROWS), flattening=1, max_epochs=3)
    epochs = weights_at(mix.exponent[0]) * TOKENS_BY_SOURCE.sum() / TOKENS_BY_SOURCE
    assert 3 - 1e-4 < epochs.max() <= 3 and mix.doc_id.value_counts().max() == 3
    with pytest.raises(ValueError, match="epochs"):
        sample_mixture(make_df(spark, SCHEMA, ROWS), budget=10**9)


def test_resample_preserves_rows_and_columns_of_balanced_sources(spark):
    rows = [(0, "a", "x " * 100_000), (1, "b", "y " * 99_999), (2, "b", "z")]
    resampled_df = resample(
        with_conflicting_columns(make_df(spark, SCHEMA, rows), "epoch")
    )
    assert_same_rows(resampled_df, [(*row, "clutter", "clutter") for row in rows])


def test_empty_input_returns_empty_output(spark):
    assert mix_sources(make_df(spark, SCHEMA, [])).isEmpty()
