"""Synthetic test corpora and reference implementations of word splitting and lowercasing."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One  TWO\r\n",
    "nul\x00inside no\xa0break\u2028line \x1f \x85",
    "Émile émile 😀 日本語",
    "echo " * 300,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(rng: random.Random, length: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_text(rng, rng.randrange(3)).split()
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with ids starting at 0, spread over several partitions."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(
        3, "doc_id"
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own, plus one with a dot in its name."""
    return df.select(
        "*", *(F.lit("clutter").alias(name) for name in (*names, "odd.name"))
    )


def with_duplicate_and_null_ids(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Append two copies of every seventh row: an exact duplicate and one with a null id."""
    subset_df = df.filter(F.col(key) % 7 == 0)
    return df.union(subset_df).union(
        subset_df.withColumn(key, F.lit(None).cast("bigint"))
    )
