"""Connected components and shortest paths over edge tables with integer nodes.

Both algorithms shrink the graph iteratively, and each task holds a bounded number of edges in
memory. Every iteration materializes a table, which is released once the next one replaces it.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.joins import join_lookup
from logloom.sources.scratch import (
    RollingMaterializer,
    materialize,
    materialize_in,
    scratch_folder,
    scratch_scope,
)

MAX_EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, chunk_size: int = MAX_EDGES_PER_CHUNK
) -> DataFrame:
    """Find the connected components of the undirected edges ``a``-``b``.

    Returns ``node``, ``group_id`` (the component's smallest node) and ``group_size``.

    Each iteration draws a new pseudo-random ranking and contracts every node into the lowest-ranked
    node it is found to be connected to. This shrinks any graph by a constant factor on average, so
    the number of iterations is logarithmic (Bögeholz, Brand and Todor, "In-database connected
    component analysis"). Tasks are packed with up to ``chunk_size`` edges, so the last iteration is
    the one in which the remaining edges fit in a single task.
    """
    folder = scratch_folder(edges.sparkSession, "components")
    with scratch_scope():
        contractions = []
        materialize_edges = RollingMaterializer("edges")
        for seed in itertools.count():
            edges = materialize_edges(edges)
            num_partitions = max(math.ceil(edges.count() / chunk_size), 1)
            rank_exprs = f"xxhash64(a, {seed}) AS x", f"xxhash64(b, {seed}) AS y"
            representatives = (
                edges.coalesce(num_partitions)
                .selectExpr("a", "b", *rank_exprs)
                .mapInArrow(
                    lambda batches: map(
                        _find_local_representatives, _iter_chunks(batches, chunk_size)
                    ),
                    "node bigint, rank bigint, leader bigint",
                )
                .groupBy("node")
                .agg(F.min_by("leader", "rank").alias("leader"))
            )
            contractions.append(materialize(representatives, "leaders"))
            if num_partitions == 1:
                break
            remaining = _relabel_nodes(
                _relabel_nodes(edges, "a", contractions[-1]), "b", contractions[-1]
            ).filter("a != b")
            edges = remaining.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()

        members, materialize_members = contractions.pop(), RollingMaterializer(
            "members"
        )
        while contractions:
            members = materialize_members(
                _relabel_nodes(contractions.pop(), "leader", members)
            )
        components = members.groupBy("leader").agg(
            F.min("node").alias("group_id"), F.count("*").alias("group_size")
        )
        return materialize_in(
            folder, join_lookup(members, components, ["leader"]).drop("leader")
        )


def compute_hop_counts(
    edges: DataFrame, roots: DataFrame, chunk_size: int = MAX_EDGES_PER_CHUNK
) -> DataFrame:
    """Return the minimum ``hops`` to each ``node`` reachable from ``roots`` via ``a``->``b`` edges.

    Runs a breadth-first search in which each iteration joins only the current frontier and writes
    only newly discovered nodes. Each time the iteration count doubles, edges into visited nodes are
    pruned; once at most ``chunk_size`` edges remain, a single task finishes the search.
    """
    folder = scratch_folder(edges.sparkSession, "hops")
    with scratch_scope():
        materialize_edges = RollingMaterializer("edges")
        materialize_frontier = RollingMaterializer("frontier")
        frontier = roots.selectExpr("node", "0L AS hops").distinct()
        for iteration in itertools.count(1):
            frontier = materialize_frontier(frontier)
            visited = materialize_in(folder, frontier)
            if iteration.bit_count() == 1:
                visited_targets = visited.selectExpr("node AS b")
                edges = materialize_edges(
                    edges.join(visited_targets, "b", "left_anti").select("a", "b")
                )
                if edges.count() <= chunk_size:
                    return materialize_in(
                        folder, _expand_frontier(frontier, edges, chunk_size)
                    )
            if frontier.isEmpty():
                return visited
            out_edges = edges.join(frontier.withColumnRenamed("node", "a"), "a")
            neighbours = out_edges.selectExpr(
                "b AS node", "hops + 1 AS hops"
            ).distinct()
            frontier = neighbours.join(visited, "node", "left_anti")


def _expand_frontier(
    frontier: DataFrame, edges: DataFrame, chunk_size: int
) -> DataFrame:
    """Compute the hops to all nodes reachable from the frontier in a single task.

    ``edges`` must have at most ``chunk_size`` rows, none of which lead to a visited node.
    """
    return (
        edges.join(frontier.withColumnRenamed("node", "a"), "a", "left")
        .select("a", "b", F.coalesce("hops", F.lit(-1)).alias("hops"))
        .repartition(1)
        .mapInArrow(
            lambda batches: map(_compute_local_hops, _iter_chunks(batches, chunk_size)),
            "node bigint, hops bigint",
        )
    )


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    representatives = representatives.selectExpr(
        f"node AS {column}", "leader AS new_name"
    )
    relabeled = df.join(representatives, column, "left").withColumn(
        column, F.coalesce("new_name", column)
    )
    return relabeled.select(*df.columns)


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[list[np.ndarray]]:
    """Yield a partition in chunks of at most ``chunk_size`` rows, with one array per column."""
    buffer: list[pa.RecordBatch] = []
    for batch in itertools.chain(batches, [None]):
        buffer += [batch] if batch else []
        while (num_rows := sum(map(len, buffer))) >= chunk_size or (
            num_rows and batch is None
        ):
            table = pa.Table.from_batches(buffer)
            yield [
                column.to_numpy().astype(np.int64)
                for column in table.slice(0, chunk_size).columns
            ]
            buffer = table.slice(chunk_size).to_batches()


def _find_local_representatives(chunk: list[np.ndarray]) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node in its connected component within the chunk."""
    a, b, a_rank, b_rank = chunk
    nodes, first_indices, endpoints = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    ranks = np.concatenate([a_rank, b_rank])[first_indices]
    rank_order = np.argsort(ranks)
    nodes = nodes[rank_order]
    ranks = ranks[rank_order]
    labels = label_components_in_memory(
        len(nodes), *np.split(np.argsort(rank_order)[endpoints], 2)
    )
    return pa.record_batch(
        {"node": nodes, "rank": ranks[labels], "leader": nodes[labels]}
    )


def label_components_in_memory(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its connected component."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return parent


def _compute_local_hops(chunk: list[np.ndarray]) -> pa.RecordBatch:
    """Compute the minimum hops to reachable edge targets, given source hops (-1 if unknown)."""
    a, b, a_hops = chunk
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    source, target = np.split(endpoints, 2)
    unreached = np.iinfo(np.int64).max
    hops = np.full(len(nodes), unreached)
    hops[source[a_hops >= 0]] = a_hops[a_hops >= 0]

    source_order = np.argsort(source)
    offsets = np.searchsorted(source[source_order], np.arange(len(nodes) + 1))
    edges_by_source = pa.LargeListArray.from_arrays(offsets, source_order)
    frontier = np.flatnonzero(hops < unreached)
    while len(frontier):
        out_edges = edges_by_source.take(frontier).flatten().to_numpy()
        relaxed_edges = out_edges[hops[source[out_edges]] + 1 < hops[target[out_edges]]]
        np.minimum.at(hops, target[relaxed_edges], hops[source[relaxed_edges]] + 1)
        frontier = np.unique(target[relaxed_edges])
    reached = np.unique(target[hops[target] < unreached])
    return pa.record_batch({"node": nodes[reached], "hops": hops[reached]})
