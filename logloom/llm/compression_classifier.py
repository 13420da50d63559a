"""Score text quality by comparing compression with dictionaries trained on good and bad texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.boosting import sigmoid
from logloom.llm.documents import sample_labelled_documents, with_computed_columns
from logloom.sources.scratch import materialize, scratch_scope

CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class CompressionClassifier:
    """One Zstandard dictionary per class, with Platt scaling to calibrate the compression gap."""

    bad: bytes
    good: bytes
    level: int
    slope: float = 0.0
    intercept: float = 0.0

    def gaps(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the bytes the good dictionary saves over the bad one, divided by sqrt(length).

        Noise grows with the square root of the length, so this makes short and long texts
        comparable.
        """
        compressed_sizes = []
        for dict_data in (self.bad, self.good):
            dictionary = zstandard.ZstdCompressionDict(dict_data) if dict_data else None
            compressor = zstandard.ZstdCompressor(
                self.level, dictionary, write_dict_id=False
            )
            compressed_sizes.append(
                np.array([len(compressor.compress(text)) for text in texts], float)
            )
        return (compressed_sizes[0] - compressed_sizes[1]) / np.sqrt(
            [max(len(text), 1) for text in texts]
        )

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        return sigmoid(self.slope * self.gaps(texts) + self.intercept)


def fit_classifier(
    documents_df: DataFrame,
    labels_df: DataFrame,
    sample_rows: int = 20_000,
    class_bytes: int = 6 * 1024 * 1024,
    dictionary_bytes: int = 256 * 1024,
    level: int = 3,
) -> CompressionClassifier:
    """Fit a classifier on a bounded sample of untruncated texts.

    ``labels_df`` has ``doc_id`` and ``label`` (1 for good). At most ``sample_rows`` labelled
    documents are sampled, and at most ``class_bytes`` per class are collected to the driver.
    Calibration uses out-of-fold gaps, weighted to match the class proportions of the full sample.
    With no labels, every score is 0.5.
    """
    texts, labels, weights = _collect_training_sample(
        documents_df, labels_df, sample_rows, class_bytes
    )
    # Use one dictionary size for all classes and folds, so gaps reflect content, not data volume.
    dict_size = min(
        dictionary_bytes, *(sum(map(len, texts[labels == n])) // 2 for n in (0, 1))
    )

    def train_on_subset(mask: np.ndarray) -> CompressionClassifier:
        samples = [texts[mask & (labels == label)].tolist() for label in (0, 1)]
        return CompressionClassifier(
            *(_train_dictionary(s, dict_size, level) for s in samples), level
        )

    gaps = np.zeros(len(texts))
    folds = np.arange(len(texts)) % CALIBRATION_FOLDS
    for fold in range(CALIBRATION_FOLDS):
        gaps[folds == fold] = train_on_subset(folds != fold).gaps(texts[folds == fold])
    slope, intercept = _fit_platt_scaling(gaps, labels, weights)
    return replace(train_on_subset(folds >= 0), slope=slope, intercept=intercept)


def score_quality(
    documents_df: DataFrame, classifier: CompressionClassifier
) -> DataFrame:
    """Add ``score`` (the probability that the text is good) and ``predicted`` (1 if score >= 0.5).

    Each row is scored independently on its full text, so IDs are ignored and duplicate rows are
    preserved. A null text is treated as empty and has a gap of 0. Existing columns with the output
    names are replaced. Empty input produces empty output.
    """

    def score_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        scores = classifier.scores(
            batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return with_computed_columns(
        documents_df, "score double, predicted int", score_batch, 4 * 1024 * 1024
    )


def _collect_training_sample(
    documents_df: DataFrame, labels_df: DataFrame, sample_rows: int, class_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return texts sorted by label, their labels, and weights that restore class proportions."""
    with scratch_scope():
        sample_df = sample_labelled_documents(documents_df, labels_df, sample_rows)
        sample_df = sample_df.withColumn(
            "text", F.coalesce("text", F.lit("")).cast("binary")
        )
        sample_df = materialize(
            sample_df.withColumn("size", F.octet_length("text")), "labelled"
        )
        metadata_pdf = sample_df.drop("text").toPandas().sort_values("draw")
        selected_pdf = metadata_pdf[metadata_pdf["size"] <= class_bytes]
        selected_pdf = selected_pdf[
            selected_pdf.groupby("label")["size"].cumsum() <= class_bytes
        ]
        is_selected = F.lit(False)
        for label, max_draw in selected_pdf.groupby("label")["draw"].max().items():
            is_selected |= (F.col("label") == label) & (F.col("draw") <= max_draw)
        table = sample_df.where(is_selected & (F.col("size") <= class_bytes)).toArrow()

    table = table.sort_by([("label", "ascending"), ("draw", "ascending")])
    labels = table["label"].to_numpy()
    class_priors = np.bincount(metadata_pdf["label"], minlength=2) / max(
        len(metadata_pdf), 1
    )
    weights = class_priors[labels] * len(labels) / np.bincount(labels)[labels]
    return table["text"].to_numpy(), labels, weights


def _train_dictionary(texts: list[bytes], dict_size: int, level: int) -> bytes:
    """Train a Zstandard dictionary, falling back to raw content if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            dict_size, texts, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:dict_size]


def _fit_platt_scaling(
    gaps: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method. A small L2 penalty keeps them finite."""
    if not len(gaps):
        return 0.0, 0.0
    mean, scale = gaps.mean(), max(gaps.std(), 1e-9)
    features = np.column_stack([(gaps - mean) / scale, np.ones(len(gaps))])
    coefs, l2_penalty = np.zeros(2), 0.1
    for _ in range(50):
        probs = sigmoid(features @ coefs)
        neg_gradient = features.T @ (weights * (labels - probs)) - l2_penalty * coefs
        hessian = features.T * (
            weights * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(2)
        coefs += np.clip(np.linalg.solve(hessian, neg_gradient), -1, 1)
    return float(coefs[0] / scale), float(coefs[1] - coefs[0] * mean / scale)
