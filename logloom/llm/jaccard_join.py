"""Exact similarity self-join of a corpus on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets are deduplicated; the smallest id is the representative.
2. Set sizes are split into bands, and each pair is searched only in the band of its larger set.
3. Within a band, `part_keys` assigns documents to candidate *buckets* (keyed by `_NEIGHBOURHOOD`),
   so that any similar pair shares at least one. Prefix filtering uses only a document's rarest
   keys, so shared boilerplate creates no hot buckets, and a document with too many unique keys is
   not assigned to any.
4. Each bucket is split into blocks of bounded size, and a *tile* holds one or two blocks.
   `find_similar_pairs_in_tile` compares them by bitmap signatures, then by intersecting sorted
   arrays.

Each step prunes only pairs that provably cannot meet the similarity threshold.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.arrays import group_sums, mix_hash
from logloom.llm.documents import (
    deduplicate_by_key,
    hint_shuffle_hash,
    sliced,
    with_computed_columns,
)
from logloom.llm.repeats import find_duplicate_records
from logloom.llm.shingles import SimilarityConfig, part_keys, find_similar_pairs_in_tile
from logloom.operators.graph import connected_components
from logloom.operators.joins import join_lookup
from logloom.sources.scratch import (
    materialize,
    materialize_in,
    scratch_folder,
    scratch_scope,
)

BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 2_000_000

_NEIGHBOURHOOD = ["band", "anchor"]
_TILE = [*_NEIGHBOURHOOD, "low_block", "high_block"]
_KEY = np.dtype([("key", "i8"), ("doc_id", "i8"), ("band", "i1"), ("needed", "i4")])
_LINKS = "a bigint, b bigint, overlap bigint, union_size bigint"


def similar_groups(
    documents: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its
    component. Documents that are already connected are not compared, so the cost of a large
    cluster is roughly linear in its size rather than quadratic.

    Null texts and texts without words have no shingles and match nothing. Long texts are not
    truncated. The similarity threshold is inclusive. Duplicate ids resolve to the greatest row;
    rows with a null id and extra columns are ignored. Empty input gives empty output.
    """
    output_dir = scratch_folder(documents.sparkSession, "similar-groups")
    with scratch_scope():
        join = _SimilarityJoin(documents, resemblance)
        # First compare each block only with adjacent blocks and the centre. This connects most of a
        # large cluster, including copies that are similar to their original but not to each other.
        edges = materialize(join.links(join.members, spanning=True, reach=1), "links")
        groups = _find_components(edges)

        large_buckets = join.members.filter(F.col("n_open") > 2 * F.col("block_size"))
        if not large_buckets.isEmpty():
            extra_edges = join.links(
                _outside_largest_group(large_buckets, groups), spanning=True
            )
            groups = _find_components(edges.union(extra_edges))

        result = join.sets.join(
            groups.toDF("representative", "group"), "representative", "left"
        )
        component_id = F.coalesce("group", "representative").alias("component_id")
        return materialize_in(
            output_dir, result.select("doc_id", "n_shingles", component_id)
        )


def find_similar_pairs(
    documents: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    Pairs have ids ``a`` < ``b`` and their ``similarity``. The mapping has each ``doc_id`` with its
    ``n_shingles`` and the ``representative`` id used for it in the pairs. Edge cases are handled as
    in `similar_groups`, which is much cheaper when clusters are large and pairs are not needed.
    """
    join = _SimilarityJoin(documents, resemblance)
    pairs = join.links(join.members, spanning=False).distinct()
    return pairs.selectExpr("a", "b", "overlap / union_size AS similarity"), join.sets


def drop_near_duplicates(
    documents: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each `similar_groups` cluster, with all its columns."""
    documents = deduplicate_by_key(documents)
    representatives = similar_groups(documents, resemblance).filter(
        "doc_id = component_id"
    )
    return documents.join(hint_shuffle_hash(representatives), "doc_id", "left_semi")


class _SimilarityJoin:
    """Materialized tables shared by all comparison passes of the join.

    Attributes:
        sets: Each ``doc_id`` with ``n_shingles`` and its ``representative``.
        members: Representatives assigned to their buckets, the input to `links`. The ``centre`` of
            a bucket is the member with the most frequent keys, which is likely the original.
    """

    def __init__(self, documents: DataFrame, resemblance: SimilarityConfig) -> None:
        texts = documents.selectExpr("CAST(doc_id AS bigint)", "CAST(text AS string)")
        texts = deduplicate_by_key(texts)
        self._resemblance = resemblance
        self.sets = materialize(_deduplicate_shingle_sets(texts, resemblance), "sets")

        (total_shingles,) = self.sets.agg(F.zeroifnull(F.sum("n_shingles"))).first()
        key_fn = partial(part_keys, resemblance=resemblance)
        keys = find_duplicate_records(
            texts, key_fn, _KEY, resemblance.most_differing(6 * total_shingles)
        )
        duplicates = self.sets.filter("doc_id != representative")
        members = _build_candidate_blocks(materialize(keys, "shared-keys"), duplicates)

        block_size = F.expr(
            f"greatest(1, least({BLOCK_DOCUMENTS}, {BLOCK_SHINGLES} >> band))"
        )
        members = members.withColumns(
            {"block_size": block_size, "group": F.col("doc_id")}
        )
        centre = F.max_by("doc_id", "commonness").alias("centre")
        members = _with_block_counts(members.withColumn("is_open", F.lit(True)), centre)
        self.members = materialize(members.filter("n_open > 1"), "members")
        candidates = texts.join(hint_shuffle_hash(self.members), "doc_id", "left_semi")
        self._texts = materialize(candidates, "candidates")

    def links(
        self, members: DataFrame, spanning: bool, reach: int | None = None
    ) -> DataFrame:
        """Find similar pairs by comparing each ``is_open`` member with the rest of its bucket.

        If ``reach`` is set, only blocks whose indices differ by at most that much are compared,
        and the bucket's ``centre`` is compared with every block.
        """
        blocks = members.selectExpr(
            "*",
            "ceil(n_open / block_size) AS open_blocks",
            "open_blocks + ceil(n_closed / block_size) AS all_blocks",
            """IF(is_open, pmod(xxhash64(doc_id), open_blocks),
                open_blocks + pmod(xxhash64(doc_id), all_blocks - open_blocks)) AS block""",
            "IF(is_open, all_blocks, open_blocks) - 1 AS last",
        )
        block = F.col("block")
        last_block = F.col("last")
        radius = F.col("all_blocks")
        if reach is not None:
            is_centre = F.col("doc_id") == F.col("centre")
            assigned_blocks = F.when(
                is_centre, F.sequence(F.lit(0), last_block)
            ).otherwise(F.array(block))
            blocks = blocks.withColumn("block", F.explode(assigned_blocks))
            radius = F.when(is_centre, 0).otherwise(reach)
        partner_blocks = F.sequence(
            F.greatest(F.lit(0), block - radius), F.least(last_block, block + radius)
        )
        return (
            blocks.join(self._texts, "doc_id")
            .withColumn("partner", F.explode(partner_blocks))
            .withColumn("low_block", F.least(block, "partner"))
            .withColumn("high_block", F.greatest(block, "partner"))
            .select(*_TILE, "doc_id", "block", "group", "text")
            .repartition(*_TILE)
            .sortWithinPartitions(*_TILE, "doc_id")
            .mapInArrow(
                partial(
                    _compare_tiles, resemblance=self._resemblance, spanning=spanning
                ),
                _LINKS,
            )
        )


def _deduplicate_shingle_sets(
    texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    def compute_digests(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        shingles, offsets = resemblance.shingle_sets(batch["text"])
        low, high = (
            group_sums(hashes, offsets).view(np.int64)
            for hashes in (shingles, mix_hash(shingles))
        )
        return {"n_shingles": np.diff(offsets), "low": low, "high": high}

    digests = with_computed_columns(
        texts, "n_shingles bigint, low bigint, high bigint", compute_digests
    )
    digests = materialize(digests.drop("text"), "digests")
    duplicate_digests = (
        digests.filter("n_shingles > 0")
        .groupBy("low", "high")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return join_lookup(digests, duplicate_digests, ["low", "high"], "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("representative")
    )


def _build_candidate_blocks(keys: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Bucket each document by the ``anchor`` (smallest ``doc_id``) of each of its rarest keys.

    This is prefix filtering over a global key order. Two similar documents share at least
    ``needed`` of either one's keys, so both have that many left from their first shared key on.
    Unique keys would sort first and are absent from the table. Ordering by a coarse frequency maps
    a cluster's keys to few anchors. ``commonness`` is the sum of that frequency over all of a
    document's keys in the band.
    """
    frequency = F.floor(F.log(4.0, F.count("*"))).alias("frequency")
    key_stats = keys.groupBy("key").agg(frequency, F.min("doc_id").alias("anchor"))
    doc_window = Window.partitionBy("doc_id", "band")
    suffix_window = doc_window.orderBy(F.desc("frequency"), F.desc("anchor"))
    return (
        join_lookup(keys, key_stats, ["key"])
        .groupBy("doc_id", "band", "needed", "frequency", "anchor")
        .count()
        .repartition("doc_id")
        .join(duplicates, "doc_id", "left_anti")
        .withColumn("remaining", F.sum("count").over(suffix_window))
        .withColumn(
            "commonness", F.sum(F.col("count") * F.col("frequency")).over(doc_window)
        )
        .filter("remaining >= needed")
        .select("doc_id", *_NEIGHBOURHOOD, "commonness")
        .distinct()
    )


def _with_block_counts(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Add per-bucket counts of open and closed members, plus any ``extra_aggs``."""
    members = materialize(members, "neighbours")
    is_open = F.col("is_open")
    counts = members.groupBy(*_NEIGHBOURHOOD).agg(
        F.count_if(is_open).alias("n_open"),
        F.count_if(~is_open).alias("n_closed"),
        *extra_aggs,
    )
    return join_lookup(members, counts, _NEIGHBOURHOOD)


def _outside_largest_group(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Set ``is_open`` only for members outside the largest component in their bucket."""
    members = members.join(groups, "doc_id", "left").select(
        "doc_id",
        *_NEIGHBOURHOOD,
        "block_size",
        F.coalesce("group_id", "doc_id").alias("group"),
    )
    largest_groups = (
        members.groupBy(*_NEIGHBOURHOOD, "group")
        .count()
        .groupBy(*_NEIGHBOURHOOD)
        .agg(F.max(F.struct("count", "group"))["group"].alias("largest"))
    )
    members = join_lookup(members, largest_groups, _NEIGHBOURHOOD)
    members = members.withColumn("is_open", F.col("group") != F.col("largest"))
    return _with_block_counts(members).filter("n_open > 0")


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.select("a", "b")).selectExpr(
        "node AS doc_id", "group_id"
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], resemblance: SimilarityConfig, spanning: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the similar pairs in each tile of a partition. The input must be sorted by tile."""

    def iter_members() -> Iterator[dict]:
        for batch in sliced(batches):
            shingles, offsets = resemblance.shingle_sets(batch["text"])
            rows = batch.drop_columns("text").to_pylist()
            for row, shingle_set in zip(rows, np.split(shingles, offsets[1:])):
                yield row | {"set": shingle_set}

    def iter_pairs() -> Iterator[tuple[int, int, int, int]]:
        tiles = itertools.groupby(
            iter_members(), lambda member: [member[name] for name in _TILE]
        )
        for (band, _, low_block, high_block), tile in tiles:
            tile = sorted(tile, key=lambda member: len(member["set"]))
            sets = [member["set"] for member in tile]
            blocks, groups = (
                np.array([member[c] for member in tile]) for c in ("block", "group")
            )
            options = {"across_blocks": low_block != high_block, "spanning": spanning}
            for i, j, overlap in find_similar_pairs_in_tile(
                sets, blocks, groups, band, resemblance, **options
            ):
                pair = sorted([tile[i]["doc_id"], tile[j]["doc_id"]])
                yield *pair, overlap, len(sets[i]) + len(sets[j]) - overlap

    pairs = iter_pairs()
    while chunk := list(itertools.islice(pairs, 10_000)):
        yield pa.record_batch(
            list(np.array(chunk, np.int64).T), ["a", "b", "overlap", "union_size"]
        )
