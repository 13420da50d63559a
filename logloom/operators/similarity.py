"""Cluster items by exact set similarity, without an all-pairs comparison."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators.graph import connected_components, label_components_in_memory
from logloom.operators.joins import join_lookup
from logloom.session import run_concurrently
from logloom.sources.scratch import materialize

CROWD = 64
BLOCK_CLASSES = 512


@dataclass(frozen=True)
class SimilarityThreshold:
    """The minimum intersection size and Jaccard similarity for two sets to be linked."""

    min_overlap: int
    min_share: Fraction

    def holds(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        union_size = size_a + size_b - overlap
        jaccard_met = (
            overlap * self.min_share.denominator
            >= union_size * self.min_share.numerator
        )
        return (overlap >= self.min_overlap) & jaccard_met


def cluster_similar_sets(
    memberships: DataFrame, threshold: SimilarityThreshold, max_rare_freq: int = CROWD
) -> DataFrame:
    """Return ``item``, ``group_id``, ``group_size`` and ``link_count`` for each linked item.

    ``memberships`` is a materialized table of distinct ``item`` and ``element`` pairs. Each item's
    set must fit in a row, as the time slots of the retained days do. An element that occurs in more
    than ``max_rare_freq`` items is *common*, and its items are never joined pairwise:

    * Links established by common elements alone are the same for all items with equal common
      elements and set size. These equivalence classes are compared in pairs of blocks, and each
      task emits only the counts and a spanning forest of their links.
    * Any other link involves a rare element, which gives an item at most ``max_rare_freq``
      candidates.
    """
    element_counts = memberships.groupBy("element").agg(
        F.count("*").alias("popularity")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("popularity", "element")))
    items = materialize(
        join_lookup(memberships, element_counts, ["element"])
        .groupBy("item")
        .agg(
            F.count("*").alias("size"),
            rarest_first["element"].alias("elements"),
            F.filter(rarest_first, lambda e: e["popularity"] > max_rare_freq)[
                "element"
            ].alias("common"),
        ),
        "sets",
    )

    def link_by_rare_elements() -> DataFrame:
        pairs = _find_similar_pairs(items, threshold, F.col("size") - F.size("common"))
        common_overlap = F.size(F.array_intersect("a.common", "b.common"))
        pairs = pairs.filter(
            ~threshold.holds(common_overlap, F.col("a.size"), F.col("b.size"))
        )
        return materialize(
            pairs.selectExpr("a.item AS a", "b.item AS b").filter("a != b"), "links"
        )

    def link_by_common_elements() -> tuple[DataFrame, DataFrame]:
        classes = materialize(
            items.filter(F.size("common") >= threshold.min_overlap)
            .groupBy("size", "common")
            .agg(F.min("item").alias("a"), F.count("*").alias("members")),
            "classes",
        )
        return classes, materialize(_class_links(classes, threshold), "class-links")

    links, (classes, class_links) = run_concurrently(
        memberships.sparkSession, link_by_rare_elements, link_by_common_elements
    )
    total_links = F.sum("link_count").alias("link_count")
    class_totals = classes.join(class_links.groupBy("a").agg(total_links), "a")
    class_items = items.join(class_totals, ["size", "common"])
    link_counts = (
        class_items.select("item", "link_count")
        .union(links.selectExpr("a", "1L"))
        .groupBy("item")
        .agg(total_links)
    )
    edges = links.union(class_links.select("b", "a")).union(
        class_items.select("a", "item")
    )
    groups = connected_components(edges.filter("a < b")).withColumnRenamed(
        "node", "item"
    )
    return groups.join(link_counts, "item")


def _class_links(classes: DataFrame, threshold: SimilarityThreshold) -> DataFrame:
    """Return each linked class ``a`` with some ``b <= a`` in its group, and its ``link_count``.

    Classes are grouped by the prefix elements that `_find_similar_pairs` would use, and compared
    in pairs of blocks.
    """
    size = F.col("size")
    common_count = F.size("common")
    remaining = common_count - F.col("place")
    probes = classes.select("*", F.posexplode("common").alias("place", "element"))
    probes = probes.filter(threshold.holds(remaining, size, remaining))
    blocks = probes.groupBy("element").agg(
        F.ceil(F.count("*") / BLOCK_CLASSES).alias("blocks")
    )
    inter_class = (
        join_lookup(probes, blocks, ["element"])
        .withColumn("block", F.pmod(F.xxhash64("a"), "blocks"))
        .withColumn("partner", F.expr("explode(sequence(0, blocks - 1))"))
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .groupBy("element", "low", "high")
        .applyInArrow(
            lambda tile: _compare_tile(tile, threshold),
            "a long, b long, link_count long",
        )
    )
    intra_class = classes.filter(threshold.holds(common_count, size, size)).selectExpr(
        "a", "a", "members - 1"
    )
    links = inter_class.union(intra_class).filter("link_count > 0")
    return links.groupBy("a", "b").agg(F.sum("link_count").alias("link_count"))


def _compare_tile(tile: pa.Table, threshold: SimilarityThreshold) -> pa.Table:
    """Link classes within one block or across two, skipping pairs that share an earlier element."""
    class_ids, sizes, member_counts, positions, blocks = (
        tile[column].to_numpy() for column in ("a", "size", "members", "place", "block")
    )
    common = tile["common"].combine_chunks()
    rows = common.value_parent_indices().to_numpy()
    columns = common.flatten().dictionary_encode()
    incidence, prefix_incidence = np.zeros(
        (2, len(tile), len(columns.dictionary)), np.float32
    )
    incidence[rows, columns.indices] = 1
    prefix_incidence[rows, columns.indices] = (
        np.arange(len(rows)) - rows.searchsorted(rows) < positions[rows]
    )

    is_single_block = tile["low"][0] == tile["high"][0]
    sides = class_ids if is_single_block else blocks
    adjacency = threshold.holds(
        (incidence @ incidence.T).astype(np.int64), sizes[:, None], sizes
    )
    adjacency &= (prefix_incidence @ prefix_incidence.T == 0) & (
        sides[:, None] != sides
    )

    order = np.argsort(class_ids)
    roots = label_components_in_memory(
        len(tile), *np.nonzero(np.triu(adjacency[np.ix_(order, order)]))
    )
    counts = adjacency @ member_counts
    return pa.table(
        {
            "a": class_ids[order],
            "b": class_ids[order][roots],
            "link_count": counts[order],
        }
    )


def _find_similar_pairs(
    sets: DataFrame, threshold: SimilarityThreshold, prefix_length: Column
) -> DataFrame:
    """Return linked sets as structs ``a`` and ``b``, in both orders and including self-pairs.

    ``elements`` are sorted rarest first. Two sets are matched on their first shared element, which
    must be among the first ``prefix_length``. From there on, both must have enough elements left
    to meet the threshold, so the most frequent elements are never used as join keys (prefix and
    positional filtering).
    """
    size = F.col("size")
    remaining = F.col("remaining")
    prefix = F.slice("elements", 1, prefix_length.cast("int"))
    probes = (
        sets.withColumn("listed", F.size("elements"))
        .select("item", "size", "listed", F.posexplode(prefix))
        .selectExpr("item", "size", "col AS element", "listed - pos AS remaining")
        .filter(threshold.holds(remaining, size, remaining))
    )
    max_overlap = F.least("l.remaining", "r.remaining")
    candidates = (
        probes.alias("l")
        .join(probes.alias("r"), "element")
        .filter(threshold.holds(max_overlap, F.col("l.size"), F.col("r.size")))
        .selectExpr("l.item AS a_item", "r.item AS b_item")
        .distinct()
    )
    for side in "ab":
        full_sets = sets.select(
            F.col("item").alias(f"{side}_item"), F.struct("*").alias(side)
        )
        candidates = candidates.join(full_sets, f"{side}_item")
    overlap = F.size(F.array_intersect("a.elements", "b.elements"))
    return candidates.filter(threshold.holds(overlap, F.col("a.size"), F.col("b.size")))
