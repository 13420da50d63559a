"""Star schema access, backed by either the live store that imports update or a snapshot of it."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.times import utc_day
from logloom.schemas import (
    COUNTS,
    DICTIONARIES,
    LEDGER,
    MESSAGES,
    NAMES,
    STAGING,
    Table,
)
from logloom.sources.filesystem import escape_globs
from logloom.sources.releases import TableSet

# Expressions that select each table's primary and foreign keys, aliased by id kind.
ID_REFERENCES = {
    MESSAGES: [
        "id AS message",
        "id_file AS file",
        "id_file AS loaded_file",
        *(f"id_{kind} AS {kind}" for kind in DICTIONARIES),
    ],
    COUNTS: ["id AS count", "id_host AS host", "id_app AS app"],
    LEDGER: ["id AS file"],
    NAMES: [f"IF(dictionary = '{kind}', id, NULL) AS {kind}" for kind in DICTIONARIES],
}


class StarSchema(ABC):
    """Read access to messages, their five dictionaries, the daily counts and the file ledger."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Return all rows of a table."""

    @abstractmethod
    def dictionary(self, kind: str) -> DataFrame:
        """Return the ``id`` and ``name`` pairs for one of `DICTIONARIES`."""

    @property
    def names(self) -> DataFrame:
        """The union of all five dictionaries, with columns ``dictionary``, ``id`` and ``name``."""
        return self.read(NAMES)

    @property
    def days(self) -> DataFrame:
        """The distinct dates (``msg_date``) that have messages."""
        return self.messages.select("msg_date").distinct()

    @property
    def messages(self) -> DataFrame:
        return self.read(MESSAGES)

    @property
    def counts(self) -> DataFrame:
        return self.read(COUNTS)

    @property
    def ledger(self) -> DataFrame:
        return self.read(LEDGER)

    @property
    def staging(self) -> DataFrame:
        return self.read(STAGING)

    @property
    def dictionaries(self) -> dict[str, DataFrame]:
        return {kind: self.dictionary(kind) for kind in DICTIONARIES}

    @property
    def hosts(self) -> DataFrame:
        return self.dictionary("host")

    @property
    def apps(self) -> DataFrame:
        return self.dictionary("app")

    @property
    def facilities(self) -> DataFrame:
        return self.dictionary("facility")

    @property
    def severities(self) -> DataFrame:
        return self.dictionary("severity")


class Store(TableSet, StarSchema):
    """The live store under ``root``. A missing folder is treated as an empty store."""

    def dictionary(self, kind: str) -> DataFrame:
        return self.read(NAMES, [kind]).select("id", "name")

    @property
    def days(self) -> DataFrame:
        """The dates that have messages, derived from partition values without scanning data."""
        partition_values = F.array_remove(
            F.split(F.lit(" ".join(self.partitions(MESSAGES))), " "), ""
        )
        msg_date = F.explode(partition_values.cast("array<date>")).alias("msg_date")
        return self.spark.range(1, numPartitions=1).select(msg_date)

    def last_id(self, kind: str) -> int:
        """Return the highest id ever assigned or referenced for a kind in `ID_REFERENCES`."""
        return self.progress.get(f"last_{kind}_id", 0)

    def note_ids(self, written_dfs: Mapping[Table, DataFrame]) -> None:
        """Advance `last_id` to the highest ids here, so no new id matches a dangling reference."""
        id_dfs = (
            df.selectExpr(*ID_REFERENCES[table]) for table, df in written_dfs.items()
        )
        ids_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), id_dfs
        )
        self.raise_last_ids(dict(zip(ids_df.columns, ids_df.groupBy().max().first())))

    def raise_last_ids(self, max_ids: Mapping[str, int | None]) -> None:
        for kind, max_id in max_ids.items():
            self.progress[f"last_{kind}_id"] = max(self.last_id(kind), max_id or 0)


class Snapshot(StarSchema):
    """A read-only folder of exported tables, each a Parquet file or folder ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def read(self, table: Table) -> DataFrame:
        if table is NAMES:
            return union_dictionaries(self.dictionaries)
        location = escape_globs(f"{self.folder}/{table.name}.parquet")
        df = self.spark.read.schema(table.schema).parquet(location)
        return df.withColumn("msg_date", utc_day()) if table is MESSAGES else df

    def dictionary(self, kind: str) -> DataFrame:
        return self.read(Table(f"syslog_{kind}", "id bigint, name string"))


def union_dictionaries(dictionaries: Mapping[str, DataFrame]) -> DataFrame:
    """Union dictionaries into one DataFrame with columns ``dictionary``, ``id`` and ``name``."""
    dfs = (
        df.selectExpr(f"'{kind}' AS dictionary", "id", "name")
        for kind, df in dictionaries.items()
    )
    return reduce(lambda acc, df: acc.union(df), dfs)
