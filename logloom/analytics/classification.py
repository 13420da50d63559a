"""Predict a message's severity or app from its text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.analytics.templates import with_template
from logloom.functions.times import timestamp
from logloom.operators.dictionaries import with_name
from logloom.operators.joins import join_lookup
from logloom.sources.scratch import materialize


@dataclass(frozen=True)
class BackoffClassifier:
    """Predicts the most frequent label for the most specific feature combination seen in training.

    A log template almost determines the label, so the model is just a table of counts. It stays
    distributed as a DataFrame and can grow with the data. If no level matches, prediction falls
    back to a weighted vote of the template's words, then to the most frequent label overall.

    Attributes:
        counts: The ``weight`` of each ``label`` per combination of feature values.
        levels: Lists of feature columns, most specific first. One column must be ``template``.
    """

    counts: DataFrame
    levels: Sequence[Sequence[str]]

    @classmethod
    def fit(
        cls, examples: DataFrame, levels: Sequence[Sequence[str]]
    ) -> BackoffClassifier:
        feature_cols = sorted({column for level in levels for column in level})
        counts = examples.groupBy(*feature_cols, "label").agg(
            F.count("*").alias("weight")
        )
        return cls(materialize(counts, "model"), levels)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. ``df`` is scanned twice, so it should be materialized."""
        lookups = [(list(level), self.counts) for level in self.levels]
        lookups += [(["template"], self._word_votes(df))]
        result = df
        for i, (keys, weights) in enumerate(lookups):
            result = join_lookup(
                result, _select_top_label(weights, keys, f"guess_{i}"), keys, "left"
            )
        fallback = _select_top_label(self.counts, [], "label").scalar()
        prediction = F.coalesce(*(f"guess_{i}" for i in range(len(lookups))), fallback)
        return result.select(*df.columns, prediction.alias("prediction"))

    def _word_votes(self, df: DataFrame) -> DataFrame:
        """Return per-word label shares for unseen templates, squared to favour predictive words."""
        share = F.col("weight") / F.sum("weight").over(Window.partitionBy("word"))
        votes = (
            self.counts.groupBy("template", "label")
            .agg(F.sum("weight").alias("weight"))
            .withColumn("word", _explode_distinct_words())
            .groupBy("word", "label")
            .agg(F.sum("weight").alias("weight"))
            # Decimal sums are order-independent, which keeps tie-breaking deterministic.
            .withColumn("weight", (share * share).cast("decimal(10,9)"))
        )
        unseen_templates = df.select("template").subtract(
            self.counts.select("template")
        )
        return unseen_templates.withColumn("word", _explode_distinct_words()).join(
            votes, "word"
        )


def predict_severity(
    messages: DataFrame, severities: DataFrame, split_time: datetime
) -> DataFrame:
    """Train on messages before ``split_time`` and predict severity for the rest."""
    examples = _build_examples(
        with_name(messages, "severity", severities), "severity", split_time
    )
    model = BackoffClassifier.fit(examples.filter("is_training"), [["template"]])
    predictions = model.predict(examples.filter("NOT is_training"))
    return predictions.selectExpr(
        "id", "label AS severity", "prediction AS predicted_severity"
    )


def infer_missing_app(
    messages: DataFrame, apps: DataFrame, split_time: datetime
) -> DataFrame:
    """Predict the app for messages without one, training on labelled ones before ``split_time``.

    Later messages with a known app are also predicted, as a holdout set for evaluation.
    """
    decoded = with_name(messages, "app", apps, "left").filter(
        "app IS NOT NULL OR id_app IS NULL"
    )
    examples = _build_examples(decoded, "app", split_time, "id_host", "id_facility")
    levels = [
        ["template", "id_facility", "id_host"],
        ["template", "id_facility"],
        ["template"],
    ]
    model = BackoffClassifier.fit(examples.filter("is_training"), levels)
    predictions = model.predict(examples.filter("NOT is_training"))
    return predictions.selectExpr("id", "label AS app", "prediction AS predicted_app")


def _build_examples(
    messages: DataFrame, label_col: str, split_time: datetime, *feature_cols: str
) -> DataFrame:
    is_training = F.col(label_col).isNotNull() & (
        F.col("created_on") < timestamp(split_time)
    )
    examples = with_template(messages).select(
        "id",
        "template",
        *feature_cols,
        F.col(label_col).alias("label"),
        is_training.alias("is_training"),
    )
    return materialize(examples, "examples")


def _explode_distinct_words() -> Column:
    words = F.regexp_extract_all(F.lower("template"), F.lit(r"\p{L}+"), 0)
    return F.explode(F.array_distinct(words))


def _select_top_label(
    weights: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Return the label with the highest total weight per key, breaking ties by label name."""
    totals = weights.groupBy(*keys, "label").agg(F.sum("weight").alias("weight"))
    top_label = F.min(F.struct(-F.col("weight"), "label"))["label"]
    return totals.groupBy(*keys).agg(top_label.alias(output_col))
