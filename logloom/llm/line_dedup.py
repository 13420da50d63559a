"""Remove boilerplate lines, i.e. lines that appear on many distinct sites.

A line repeated within a single site is kept, however often it occurs. Only built-in Spark
functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.documents import deduplicate_by_key, hint_shuffle_hash
from logloom.operators.joins import with_columns_barrier
from logloom.sources.scratch import (
    materialize,
    materialize_in,
    scratch_folder,
    scratch_scope,
)

# Estimates within this many standard errors of the threshold are verified with an exact count.
DOUBT = 6

_TRIM_CHARS = "\t\v\f\r "


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = 10,
    site: str = "source",
    sketch_bits: int = 10,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_lines``, ``n_removed`` and cleaned ``text``.

    A line is removed everywhere if it occurs under at least ``min_sites`` distinct values of the
    ``site`` column. Text is split on line feeds, and lines are trimmed and compared by a 64-bit
    hash. Blank lines are always kept, and line order is preserved. Distinct sites are estimated
    with HyperLogLog (``2 ** sketch_bits`` registers) and counted exactly near the threshold.

    A null text stays null and has no lines; an empty text has one blank line. Long texts are not
    truncated. Null counts as a distinct site. Duplicate ids resolve to the greatest row; rows with
    a null id and extra columns are ignored. Empty input gives empty output.
    """
    documents = deduplicate_by_key(
        documents.select("doc_id", "text", F.col(site).alias("site"))
    )
    output_dir = scratch_folder(documents.sparkSession, "removed-lines")
    with scratch_scope():
        lines = materialize(_hash_lines(documents), "lines")
        removals = materialize_in(
            output_dir,
            lines.join(
                find_boilerplate_lines(lines, min_sites, sketch_bits), "line_hash"
            )
            .groupBy("doc_id")
            .agg(F.collect_list("line_no").alias("removed")),
        )

    annotated = with_columns_barrier(
        documents.drop("site").join(hint_shuffle_hash(removals), "doc_id", "left"),
        lines=F.split("text", "\n"),
        removed=F.coalesce("removed", F.array().cast("array<int>")),
    )
    kept_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n])"
    )
    return annotated.selectExpr(
        "doc_id",
        "CAST(nvl(array_size(lines), 0) AS bigint) AS n_lines",
        "CAST(size(removed) AS bigint) AS n_removed",
        f"IF(size(removed) = 0, text, array_join({kept_lines_sql}, '\\n')) AS text",
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line_hash`` with at least ``min_sites`` distinct ``site`` values.

    ``lines`` should already be materialized.
    """
    margin = max(1.0, min_sites * DOUBT * 1.04 / math.sqrt(1 << sketch_bits))
    # Each task builds partial sketches, which the aggregation merges per line.
    approx_sites = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("site"), sketch_bits)
    )
    estimates = lines.groupBy("line_hash").agg(approx_sites.alias("sites"))
    candidates = materialize(
        estimates.filter(F.col("sites") >= min_sites - margin), "spread"
    )

    is_certain = F.col("sites") >= min_sites + margin
    borderline = lines.join(candidates.filter(~is_certain), "line_hash").select(
        "line_hash", "site"
    )
    confirmed = (
        # Without the barrier, the count reuses the join's partitioning and skewed keys aren't split.
        with_columns_barrier(borderline, line_hash=F.col("line_hash"))
        .distinct()
        .groupBy("line_hash")
        .agg(F.count("*").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return materialize(
        candidates.filter(is_certain).union(confirmed).drop("sites"), "boilerplate"
    )


def _hash_lines(documents: DataFrame) -> DataFrame:
    lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    return (
        documents.select("doc_id", "site", lines)
        .withColumn("line", F.btrim("line", F.lit(_TRIM_CHARS)))
        .filter("line != ''")
        .select("doc_id", "site", "line_no", F.xxhash64("line").alias("line_hash"))
    )
