"""Dictionary encoding and decoding between names and ids for the five dictionary tables.

Names are matched exactly, and an id never changes once assigned. No join here has a broadcast hint:
the host dictionary grows with the fleet, so Spark picks a strategy from each dictionary's size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.times import utc_day
from logloom.operators.ids import generate_id
from logloom.operators.joins import join_lookup
from logloom.schemas import MESSAGES, NAMES

LastIds = Mapping[str, int | Column]


def resolve_name_ids(df: DataFrame, names: DataFrame, last_ids: LastIds) -> DataFrame:
    """Return each distinct name in ``df`` with its lowest existing id, or a newly generated one.

    ``names`` is the union of the dictionaries. ``last_ids`` selects which of them to use and gives
    the highest id in each.
    """
    keys = ["dictionary", "name"]
    is_new = F.col("id").isNull().cast("int")
    return NAMES.conform(
        df.unpivot([], list(last_ids), *keys)
        .filter("name IS NOT NULL")
        .distinct()
        .join(names, keys, "left")
        .groupBy(*keys)
        .agg(F.min("id").alias("id"))
        .withColumn(
            "id",
            F.coalesce("id", generate_id(keys, _last_id(last_ids), reserve=is_new)),
        )
    )


def get_entries_added_after(names: DataFrame, last_ids: LastIds) -> DataFrame:
    """Return the entries of ``names`` whose id is above their dictionary's ``last_ids`` value."""
    return names.filter(F.col("id") > _last_id(last_ids))


def build_new_dictionary_entries(
    df: DataFrame, names: DataFrame, last_ids: LastIds
) -> DataFrame:
    """Build entries for the names in ``df`` missing from ``names``; see `resolve_name_ids`."""
    return get_entries_added_after(resolve_name_ids(df, names, last_ids), last_ids)


def with_id(
    df: DataFrame,
    kind: str,
    dictionary: DataFrame,
    how: str = "inner",
    *,
    unique: bool = False,
) -> DataFrame:
    """Add ``id_<kind>`` by looking up the name in column ``kind``, using its lowest id.

    Set ``unique`` if the dictionary has no duplicate names, to skip the deduplication shuffle.
    """
    if not unique:
        dictionary = dictionary.groupBy("name").agg(F.min("id").alias("id"))
    return join_lookup(
        df, dictionary.selectExpr(f"name AS {kind}", f"id AS id_{kind}"), [kind], how
    )


def with_name(
    df: DataFrame, kind: str, dictionary: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the name column ``kind`` by looking up ``id_<kind>``."""
    names = dictionary.selectExpr(f"id AS id_{kind}", f"name AS {kind}")
    return df.join(names, f"id_{kind}", how)


def encode_messages(
    df: DataFrame, dictionaries: Mapping[str, DataFrame], *, unique: bool = False
) -> DataFrame:
    """Encode staged rows that have ``id`` and ``id_file`` into the message table schema.

    The app is optional and becomes null if unknown; rows missing any other name are dropped.
    For ``unique``, see `with_id`.
    """
    for kind, dictionary in dictionaries.items():
        df = with_id(df, kind, dictionary, _join_type(kind), unique=unique)
    return MESSAGES.conform(df.withColumn("msg_date", utc_day()))


def encode_counts(
    counts: DataFrame, dictionaries: Mapping[str, DataFrame], *, unique: bool = False
) -> DataFrame:
    """Add ``id_host`` and ``id_app`` to counts keyed by name. For ``unique``, see `with_id`."""
    for kind in ("host", "app"):
        counts = with_id(
            counts, kind, dictionaries[kind], _join_type(kind), unique=unique
        )
    return counts


def decode(df: DataFrame, dictionaries: Mapping[str, DataFrame]) -> DataFrame:
    """Add the name columns from the given dictionaries; the inverse of `encode_messages`."""
    for kind, dictionary in dictionaries.items():
        df = with_name(df, kind, dictionary, _join_type(kind))
    return df


def _last_id(last_ids: LastIds) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("dictionary") == kind, last_id)
            for kind, last_id in last_ids.items()
        )
    )


def _join_type(kind: str) -> str:
    return "left" if kind == "app" else "inner"
