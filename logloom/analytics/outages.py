"""Multi-host outage analysis: correlated failures, host dependencies and root cause ranking."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.analytics.errors import filter_errors
from logloom.functions.text import field_values
from logloom.functions.times import seconds_between, time_bucket_index
from logloom.operators.dictionaries import with_id, with_name
from logloom.operators.graph import connected_components, compute_hop_counts
from logloom.operators.joins import join_lookup
from logloom.operators.ordered import OrderedRows
from logloom.operators.similarity import SimilarityThreshold, cluster_similar_sets
from logloom.session import run_concurrently
from logloom.sources.scratch import materialize

TIME_BUCKET = timedelta(minutes=5)
MIN_ERRORS_PER_BUCKET = 3
CO_FAILURE_THRESHOLD = SimilarityThreshold(min_overlap=2, min_share=Fraction(1, 4))

# Root cause score weights for having failing dependents, failing early, and having no upstream
# that failed first.
DEPENDENTS_WEIGHT = 0.6
EARLINESS_WEIGHT = 0.3
ORIGIN_WEIGHT = 0.1


def aggregate_errors_by_bucket(errors: DataFrame) -> DataFrame:
    """Aggregate errors by host and time bucket."""
    return errors.groupBy("id_host", _time_bucket()).agg(
        F.count("*").alias("error_count"),
        F.min("created_on").alias("first_error_on"),
        F.max("created_on").alias("last_error_on"),
    )


def extract_host_dependencies(
    messages: DataFrame, hosts: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Pair each ``id_host`` with every other known host named in its ``upstream=`` fields."""
    text = F.col("msg")
    upstream_refs = (
        messages.filter(text.contains("upstream="))
        .select(
            "id_host",
            *extra_keys,
            F.explode(field_values(text, "upstream")).alias("upstream"),
        )
        .distinct()
    )
    return with_id(upstream_refs, "upstream", hosts).filter("id_host != id_upstream")


def group_hosts_by_correlated_failures(
    messages: DataFrame, severities: DataFrame
) -> DataFrame:
    """Cluster hosts whose error bursts often coincide, e.g. due to shared power or storage."""
    buckets = aggregate_errors_by_bucket(filter_errors(messages, severities))
    bursts = buckets.filter(F.col("error_count") >= MIN_ERRORS_PER_BUCKET).select(
        "id_host", "slot"
    )
    return _build_co_failure_groups(materialize(bursts, "bursts"))


def find_dependent_hosts(
    messages: DataFrame, hosts: DataFrame, root_host: str
) -> DataFrame:
    """Return the transitive dependents of ``root_host`` with shortest-path length and next hop."""
    dependencies = with_name(
        extract_host_dependencies(messages, hosts), "host", hosts
    ).drop("id_host")
    edges = with_id(dependencies, "host", hosts).selectExpr(
        "id_upstream AS a", "id_host AS b", "upstream"
    )
    edges = materialize(edges, "dependencies")
    root_node = (
        hosts.filter(F.col("name") == root_host)
        .groupBy("name")
        .agg(F.min("id").alias("node"))
    )
    hop_counts = compute_hop_counts(edges, root_node)
    next_hops = (
        edges.join(hop_counts.selectExpr("node AS a", "hops"), "a")
        .groupBy(F.col("b").alias("node"), (F.col("hops") + 1).alias("hops"))
        .agg(F.min("upstream").alias("via_host"))
    )
    paths = hop_counts.join(next_hops, ["node", "hops"], "left").withColumnRenamed(
        "node", "id_host"
    )
    return with_name(paths, "host", hosts).select(
        "host", F.col("hops").cast("int"), "via_host"
    )


def rank_root_causes(
    messages: DataFrame, hosts: DataFrame, severities: DataFrame
) -> DataFrame:
    """Rank each multi-host outage's root cause candidates, with ``place`` and ``score`` (0 to 1).

    In a large fleet something is always failing, so timing alone does not define an outage. Bursts
    in the same or adjacent time buckets are grouped only if one host depends on the other, their
    errors name the same upstream, or the hosts often fail together. Candidates are the failing
    hosts and any upstream that at least two of them name in their errors; a host that is down logs
    nothing, so a candidate may have no errors of its own.
    """
    errors = filter_errors(messages, severities)
    bursts, dependencies, error_upstreams = run_concurrently(
        messages.sparkSession,
        lambda: materialize(_detect_error_bursts(errors), "bursts"),
        lambda: materialize(extract_host_dependencies(messages, hosts), "dependencies"),
        lambda: materialize(
            extract_host_dependencies(errors, hosts, _time_bucket()), "blame"
        ),
    )
    concurrent_bursts, co_failure_groups = run_concurrently(
        messages.sparkSession,
        lambda: materialize(
            _join_concurrent_upstream_bursts(bursts, dependencies), "coinciding"
        ),
        lambda: _build_co_failure_groups(bursts),
    )
    upstream_refs = bursts.join(error_upstreams, ["id_host", "slot"])
    outage_bursts = connected_components(
        _build_outage_edges(bursts, concurrent_bursts, upstream_refs, co_failure_groups)
    )
    outage_bursts = materialize(
        bursts.join(outage_bursts.selectExpr("node", "group_id AS outage_id"), "node"),
        "outages",
    )
    upstream_links = concurrent_bursts.select(
        "node", "id_upstream", "follows_upstream"
    ).union(upstream_refs.selectExpr("node", "id_upstream", "FALSE"))
    candidates = with_name(
        _score_root_cause_candidates(outage_bursts, upstream_links), "host", hosts
    )
    candidates = materialize(
        candidates.withColumn("doubt", -F.col("score")), "suspects"
    )
    ranked = OrderedRows(candidates, ["outage_id"], ["doubt", "host", "id_host"])
    return ranked.with_running_sum("place", F.lit(1)).select(
        *(
            "outage_id",
            "started_on",
            "ended_on",
            "host_count",
            "place",
            "host",
            "score",
        ),
        *("first_error_on", "error_count", "failing_dependents", "follows_upstream"),
    )


def _time_bucket() -> Column:
    return time_bucket_index(F.col("created_on"), TIME_BUCKET).alias("slot")


def _build_co_failure_groups(bursts: DataFrame) -> DataFrame:
    host_buckets = bursts.selectExpr("id_host AS item", "slot AS element")
    return cluster_similar_sets(host_buckets, CO_FAILURE_THRESHOLD).withColumnRenamed(
        "item", "id_host"
    )


def _detect_error_bursts(errors: DataFrame) -> DataFrame:
    """Return time buckets well above the host's baseline error rate, each as a graph ``node``.

    Without the baseline, a noisy host would count as failing in every bucket and merge all outages
    into one.
    """
    host_window = Window.partitionBy("id_host")
    bucket_span = (
        F.max("slot").over(host_window)
        - F.min("slot").over(host_window)
        + timedelta(days=1) // TIME_BUCKET
    )
    return (
        aggregate_errors_by_bucket(errors)
        .withColumn("usual", F.sum("error_count").over(host_window) / bucket_span)
        .filter(F.col("error_count") >= MIN_ERRORS_PER_BUCKET)
        .filter("error_count > usual + 3 * sqrt(usual)")
        .withColumn("node", F.xxhash64("id_host", "slot"))
    )


def _join_concurrent_upstream_bursts(
    bursts: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """Join each burst to the bursts of its host's upstreams that are at most one bucket away.

    Each dependency is joined from the host with fewer bursts, which avoids a row explosion for
    hosts with both many bursts and many neighbours.
    """
    burst_counts = bursts.groupBy("id_host").agg(F.count("*").alias("own"))
    host_pairs = (
        dependencies.join(burst_counts, "id_host")
        .join(burst_counts.toDF("id_upstream", "theirs"), "id_upstream")
        .selectExpr(
            "own <= theirs AS is_dependent",
            "IF(own <= theirs, id_host, id_upstream) AS id_host",
            "IF(own <= theirs, id_upstream, id_host) AS id_other",
        )
    )
    burst = F.struct("node", "id_host", "first_error_on")
    other_bursts = bursts.select(
        F.col("id_host").alias("id_other"), "slot", burst.alias("other")
    )
    return (
        host_pairs.join(bursts.select("id_host", "slot", burst.alias("one")), "id_host")
        .withColumn("slot", F.expr("explode(array(slot - 1, slot, slot + 1))"))
        .join(other_bursts, ["id_other", "slot"])
        .selectExpr(
            "IF(is_dependent, one, other) AS down", "IF(is_dependent, other, one) AS up"
        )
        .selectExpr(
            "down.node",
            "up.node AS upstream_node",
            "up.id_host AS id_upstream",
            "up.first_error_on < down.first_error_on AS follows_upstream",
        )
    )


def _build_outage_edges(
    bursts: DataFrame,
    concurrent_bursts: DataFrame,
    upstream_refs: DataFrame,
    co_failure_groups: DataFrame,
) -> DataFrame:
    """Build the edges that connect bursts of the same outage.

    For its time bucket and the next, each burst gets a join key for its own host, each upstream
    named in its errors and its co-failure group. Bursts sharing a key are linked to a single
    representative rather than pairwise.
    """
    burst_keys = materialize(
        bursts.selectExpr("node", "slot", "'host' AS kind", "id_host AS hub")
        .union(upstream_refs.selectExpr("node", "slot", "'host'", "id_upstream"))
        .union(
            bursts.join(co_failure_groups, "id_host").selectExpr(
                "node", "slot", "'group'", "group_id"
            )
        )
        .withColumn("slot", F.expr("explode(array(slot, slot + 1))")),
        "visits",
    )
    representatives = burst_keys.groupBy("kind", "hub", "slot").agg(
        F.min("node").alias("a")
    )
    edges = join_lookup(
        burst_keys, representatives, ["kind", "hub", "slot"]
    ).selectExpr("a", "node AS b")
    return (
        edges.filter("a != b")
        .union(concurrent_bursts.select("node", "upstream_node"))
        .distinct()
    )


def _score_root_cause_candidates(
    outage_bursts: DataFrame, upstream_links: DataFrame
) -> DataFrame:
    """Return one scored row per outage and candidate, based on the bursts and their upstreams."""
    outages = outage_bursts.groupBy("outage_id").agg(
        F.min("first_error_on").alias("started_on"),
        F.max("last_error_on").alias("ended_on"),
        F.count_distinct("id_host").alias("host_count"),
    )
    dependent_bursts = outage_bursts.join(upstream_links, "node")
    signal_dfs = (
        outage_bursts.select("outage_id", "id_host", "first_error_on", "error_count"),
        dependent_bursts.select("outage_id", "id_host", "follows_upstream"),
        dependent_bursts.selectExpr(
            "outage_id", "id_upstream AS id_host", "id_host AS dependent"
        ),
    )
    is_failing = F.col("first_error_on").isNotNull()
    delay_minutes = seconds_between(F.col("started_on"), F.col("first_error_on")) / 60
    score = (
        DEPENDENTS_WEIGHT
        * F.col("failing_dependents")
        / (F.col("host_count") - is_failing.cast("int"))
        + EARLINESS_WEIGHT * F.zeroifnull(1 / (1 + delay_minutes))
        + ORIGIN_WEIGHT * (is_failing & ~F.col("follows_upstream")).cast("int")
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), signal_dfs
        )
        .groupBy("outage_id", "id_host")
        .agg(
            F.min("first_error_on").alias("first_error_on"),
            F.zeroifnull(F.sum("error_count")).alias("error_count"),
            F.count_distinct("dependent").alias("failing_dependents"),
            (F.count_if("follows_upstream") > 0).alias("follows_upstream"),
        )
        .filter(is_failing | (F.col("failing_dependents") > 1))
        .join(outages.filter("host_count > 1"), "outage_id")
        .withColumn("score", score)
    )
