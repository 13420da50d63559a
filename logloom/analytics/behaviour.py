"""Host behaviour baselines: hourly activity clustering and message-type anomaly scoring."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.analytics.errors import HOUR
from logloom.analytics.templates import with_template
from logloom.functions.times import time_bucket_index, time_bucket_start
from logloom.operators.dictionaries import decode, with_name
from logloom.operators.joins import join_lookup
from logloom.sources.scratch import materialize

HOURS_OF_DAY = range(24)
MESSAGE_TYPE_COLUMNS = ("id_app", "id_severity", "template")

# Total pseudo-count used to smooth each host's history towards the fleet-wide distribution.
FLEET_PRIOR_WEIGHT = 10


def cluster_hosts_by_hourly_activity(
    messages: DataFrame,
    hosts: DataFrame,
    num_clusters: int = 4,
    min_messages: int = 24,
    seed: int = 0,
) -> DataFrame:
    """Cluster hosts with k-means on the fraction of their messages in each UTC hour of the day.

    ``distance`` is the Euclidean distance from a host's profile to its cluster centroid.
    """
    hourly_counts = messages.groupBy(
        "id_host", F.hour("created_on").alias("hour")
    ).count()
    shares_sql = ", ".join(
        f"sum(IF(hour = {hour}, count, 0)) / sum(count)" for hour in HOURS_OF_DAY
    )
    profiles = materialize(
        with_name(hourly_counts, "host", hosts)
        .groupBy("host")
        .agg(
            F.sum("count").alias("msg_count"),
            F.expr(f"array({shares_sql})").alias("profile"),
        )
        .filter(F.col("msg_count") >= min_messages),
        "profiles",
    ).withColumn("features", array_to_vector("profile"))
    # Spark's k-means fails with fewer than two distinct profiles.
    if profiles.select("profile").distinct().count() < 2:
        clustered = profiles.withColumn("cluster_no", F.lit(0))
    else:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-6, predictionCol="cluster_no"
        )
        clustered = kmeans.fit(profiles).transform(profiles)

    centroid_sql = ", ".join(f"avg(profile[{hour}])" for hour in HOURS_OF_DAY)
    centroids = clustered.groupBy("cluster_no").agg(
        F.expr(f"array({centroid_sql})").alias("mean")
    )
    squared_diffs = F.zip_with("profile", "mean", lambda x, y: (x - y) * (x - y))
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: one row per cluster.
    return clustered.join(F.broadcast(centroids), "cluster_no").select(
        "host", "msg_count", "cluster_no", distance.alias("distance")
    )


def score_hourly_anomalies(
    messages: DataFrame, hosts: DataFrame, apps: DataFrame, severities: DataFrame
) -> DataFrame:
    """Score each host-hour by how far its messages deviate from the host's other hours.

    A message type is its app, severity and template. ``surprise`` is the log-likelihood ratio of
    the hour's type distribution against the host's baseline. The baseline excludes the scored hour
    (leave-one-out), so a large burst can't mask itself. ``score`` is the per-host z-score of
    ``surprise``, and the ``main_`` columns identify the top contributing message type.
    """
    hour = time_bucket_index(F.col("created_on"), HOUR).alias("hour")
    type_counts = (
        with_template(messages)
        .groupBy("id_host", hour, *MESSAGE_TYPE_COLUMNS)
        .agg(F.count("*").alias("seen"))
    )
    type_counts = materialize(type_counts, "host-hours").withColumn(
        "kind", F.xxhash64(*MESSAGE_TYPE_COLUMNS)
    )
    baseline = materialize(_compute_baseline_distribution(type_counts), "usual-mix")

    observed = F.col("seen")
    msg_count = F.col("msg_count")
    surprise = F.col("surprise")
    expected_share = (F.col("weight") - observed) / (F.col("total_weight") - msg_count)
    hourly_stats = (
        type_counts.join(baseline, ["id_host", "kind"])
        .withColumn(
            "msg_count", F.sum(observed).over(Window.partitionBy("id_host", "hour"))
        )
        .withColumn("surprise", observed * F.log(observed / msg_count / expected_share))
        .groupBy("id_host", "hour")
        .agg(
            F.sum(observed).alias("msg_count"),
            F.sum(surprise).alias("surprise"),
            F.max(F.struct(surprise, *MESSAGE_TYPE_COLUMNS)).alias("main"),
        )
        .select("*", *(f"main.{column}" for column in MESSAGE_TYPE_COLUMNS))
    )

    host_window = Window.partitionBy("id_host")
    # Floor the standard deviation so that noise doesn't inflate scores for low-variance hosts.
    stddev = F.greatest(F.stddev_pop(surprise).over(host_window), F.lit(1))
    scored = hourly_stats.withColumn(
        "score", (surprise - F.avg(surprise).over(host_window)) / stddev
    )
    decoded = with_name(
        decode(scored, {"host": hosts, "app": apps}), "severity", severities, "left"
    )
    return decoded.select(
        "host",
        time_bucket_start(F.col("hour"), HOUR).alias("hour_start"),
        "msg_count",
        "surprise",
        "score",
        *(
            F.col(column).alias(f"main_{column}")
            for column in ("app", "severity", "template")
        ),
    )


def _compute_baseline_distribution(type_counts: DataFrame) -> DataFrame:
    """Return ``weight`` (count plus prior) per host and type, with the host's ``total_weight``."""
    host_counts = type_counts.groupBy("id_host", "kind").agg(F.sum("seen").alias("own"))
    fleet_counts = type_counts.groupBy("kind").agg(F.sum("seen").alias("fleet"))
    totals = type_counts.groupBy("id_host").agg(
        (F.sum("seen") + FLEET_PRIOR_WEIGHT).alias("total_weight")
    )
    weight = (
        F.col("own")
        + FLEET_PRIOR_WEIGHT * F.col("fleet") / type_counts.agg(F.sum("seen")).scalar()
    )
    joined = join_lookup(
        join_lookup(host_counts, fleet_counts, ["kind"]), totals, ["id_host"]
    )
    return joined.select("id_host", "kind", weight.alias("weight"), "total_weight")
