"""Tests for the skew-resistant operators, checked against brute force on inputs with hot keys."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logloom.operators import similarity
from logloom.operators.graph import connected_components, compute_hop_counts
from logloom.operators.ids import generate_id, reserved_id, with_row_ids
from logloom.operators.ordered import SLICE, OrderedRows, top_n_per_group
from logloom.operators.quantiles import percentiles
from logloom.operators.similarity import SimilarityThreshold, cluster_similar_sets
from tests.helpers import START, assert_same_rows, make_df


def unsliced_window():
    return Window.partitionBy("key").orderBy("time", "id")


@pytest.fixture
def skewed(spark, small_slices):
    """Return a DataFrame with two hot keys (one null), half of whose rows share a timestamp."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(300)}"]),
            START + timedelta(microseconds=rng.choice([0, rng.randint(-999, 999)])),
            row_id,
            rng.choice([None] * 99 + [row_id]),
        )
        for row_id in range(6000)
    ]
    return make_df(
        spark, "key string, time timestamp_ntz, id bigint, rare bigint", rows
    )


def expected_components(edges) -> dict[int, set[int]]:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        smaller, larger = sorted([components[a], components[b]], key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def test_hot_keys_are_split_into_bounded_slices(skewed):
    slice_sizes_df = (
        OrderedRows(skewed, ["key"], ["time", "id"])
        .sliced()
        .groupBy("key", SLICE)
        .count()
    )
    assert max(row["count"] for row in slice_sizes_df.collect()) < 700


def test_lag_and_lead_cross_slice_boundaries(skewed):
    def build_lag_columns(window):
        return {
            f"n{offset + 3}": F.lag("id", offset).over(window)
            for offset in range(-3, 4)
        }

    ordered = OrderedRows(skewed, ["key"], ["time", "id"], reach=3)
    assert ordered.is_cut
    assert_same_rows(
        ordered.with_neighbours(build_lag_columns),
        skewed.withColumns(build_lag_columns(unsliced_window())).collect(),
    )


def test_running_sum_and_forward_fill_cross_slice_boundaries(skewed):
    ordered = OrderedRows(skewed, ["key"], ["time", "id"])
    running_sum = F.sum("id").over(unsliced_window())
    last_non_null = F.last("rare", ignorenulls=True).over(unsliced_window())
    assert_same_rows(
        ordered.with_running_sum("x", F.col("id")),
        skewed.select("*", running_sum).collect(),
    )
    assert_same_rows(
        ordered.with_last_known("x", F.col("rare")),
        skewed.select("*", last_non_null).collect(),
    )


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group_handles_small_and_large_limits(skewed, count):
    ranked_df = skewed.withColumn("place", F.row_number().over(unsliced_window()))
    expected_df = ranked_df.filter(f"place <= {count}")
    result_df = top_n_per_group(
        skewed, ["key"], [F.col("time"), F.col("id")], count, "place"
    )
    assert_same_rows(result_df, expected_df.collect())


def test_percentiles_are_exact_across_bins(spark):
    rng = random.Random(0)
    values = {None: [5], "two": [-1, 0], "flat": [7] * 100}
    values["wide"] = sorted(rng.randint(-20_000, 20_000) for _ in range(3001))
    histogram = [
        (key, *entry) for key in values for entry in Counter(values[key]).items()
    ]
    histogram = make_df(spark, "name string, value bigint, frequency bigint", histogram)
    percents = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = [
        (k, *(v[(p * len(v) + 99) // 100 - 1] for p in percents.values()))
        for k, v in values.items()
    ]
    assert_same_rows(percentiles(histogram, "name", percents), expected)


def test_generated_ids_are_unique_deterministic_and_above_last_id(spark):
    def collect_ids(num_partitions: int) -> dict:
        df = spark.range(0, 5000, numPartitions=num_partitions).selectExpr(
            "id AS key", "id % 4 AS n"
        )
        df = df.withColumn("first", generate_id(["key"], 77, F.col("n"))).filter(
            "n > 0"
        )
        df = df.withColumn("number", F.expr("explode(sequence(1, n))"))
        id_col = reserved_id(F.col("first"), F.col("number"))
        return dict(df.select(F.struct("key", "number"), id_col).collect())

    assigned_ids = collect_ids(1)
    assert (
        assigned_ids == collect_ids(7)
        and len(set(assigned_ids.values())) == 7500
        and min(assigned_ids.values()) > 77
    )
    duplicates_df = with_row_ids(
        spark.range(0, 1000, numPartitions=3).selectExpr("1 AS same"), after=77
    )
    expected_ids = [
        *range(78, 78 + 333),
        *range(412, 412 + 333),
        *range(746, 746 + 334),
    ]
    assert [row.id for row in duplicates_df.collect()] == expected_ids


def test_connected_components_handles_chains_and_stars_spanning_partitions(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(1000)] + [(2000, 2000 + n) for n in range(1000)]
    edges += [(-rng.randrange(1, 900), -rng.randrange(1, 900)) for _ in range(500)]
    rng.shuffle(edges)
    expected = [
        (node, min(component), len(component))
        for node, component in expected_components(edges).items()
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges), 100), expected
    )
    assert connected_components(make_df(spark, "a bigint, b bigint", [])).isEmpty()


@pytest.mark.parametrize("edges_at_once", [40, 10_000])
def test_hop_counts_match_shortest_paths(spark, edges_at_once):
    rng = random.Random(0)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(500)]
    hops, frontier = {}, {0}
    for distance in range(150):
        hops |= dict.fromkeys(frontier, distance)
        frontier = {b for a, b in edges if a in frontier} - set(hops)
    root_df = make_df(spark, "node bigint", [(0,)])
    result_df = compute_hop_counts(
        make_df(spark, "a bigint, b bigint", edges), root_df, edges_at_once
    )
    assert 100 < len(hops) < 150
    assert_same_rows(result_df, hops.items())


@pytest.mark.parametrize("crowd", [1, 6, 1000])
def test_clusters_are_independent_of_frequent_element_threshold(
    spark, crowd, monkeypatch
):
    monkeypatch.setattr(similarity, "BLOCK_CLASSES", 8)
    rng, sets = random.Random(0), defaultdict(set)
    for item in range(200):
        sets[item] |= {element for element in (-1, -2, -3) if rng.random() < 0.4}
        sets[item] |= {
            item // 2 * 3 + rng.randrange(8) for _ in range(rng.randrange(9))
        }
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= max(2, len(sets[a] | sets[b]) / 4)
    ]
    degrees = Counter(item for edge in edges for item in edge)
    expected = [
        (item, min(g), len(g), degrees[item])
        for item, g in expected_components(edges).items()
    ]
    members_df = make_df(
        spark, "item bigint, element bigint", [(i, e) for i in sets for e in sets[i]]
    )
    assert_same_rows(
        cluster_similar_sets(members_df, SimilarityThreshold(2, Fraction(1, 4)), crowd),
        expected,
    )


def test_clusters_large_clique_without_enumerating_pairs(spark):
    members_df = spark.range(100_000).selectExpr(
        "id AS item", "explode(array(-1, -2, id DIV 2)) AS element"
    )
    result_df = (
        cluster_similar_sets(members_df, SimilarityThreshold(2, Fraction(1, 4)))
        .drop("item")
        .distinct()
    )
    assert_same_rows(result_df, [(0, 100_000, 99_999)])


def test_clusters_many_distinct_similar_sets_without_materializing_pairs(
    spark, monkeypatch
):
    rng = random.Random(0)
    materialized_dfs = {}
    original_materialize = similarity.materialize
    bitmasks = [sum(1 << bit for bit in rng.sample(range(24), 12)) for _ in range(1500)]
    rows = [
        (item, bit)
        for item, mask in enumerate(bitmasks)
        for bit in range(24)
        if mask >> bit & 1
    ]

    def spy_materialize(df, label):
        return materialized_dfs.setdefault(label, original_materialize(df, label))

    monkeypatch.setattr(similarity, "materialize", spy_materialize)
    members_df = make_df(spark, "item bigint, element bigint", rows)
    result_df = cluster_similar_sets(members_df, SimilarityThreshold(2, Fraction(1, 4)))
    degrees = [
        sum((mask & other).bit_count() >= 5 for other in bitmasks) - 1
        for mask in bitmasks
    ]
    assert_same_rows(
        result_df, [(item, 0, 1500, degree) for item, degree in enumerate(degrees)]
    )
    assert (
        max(df.count() for df in materialized_dfs.values())
        < 10 * len(bitmasks)
        < sum(degrees) / 100
    )
