"""Jobs that analyze log volume by host, app and time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logloom.analytics import behaviour, volume
from logloom.queries.presets import (
    NAMED_COUNTS_SQL,
    NAMED_MESSAGES_SQL,
    ascii_lower_sql,
)
from logloom.sources.store import Snapshot

AS_OF = date(2023, 12, 31)
FORECAST_START = date(2023, 12, 18)


def silent_and_new_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each host's activity, flagging hosts that stopped or recently started logging."""
    snapshot = Snapshot(spark, data_dir)
    return volume.classify_host_activity(snapshot.counts, snapshot.hosts, AS_OF)


SILENT_AND_NEW_HOSTS_SQL = f"""
SELECT h.name AS host, min(msg_date) AS first_date, max(msg_date) AS last_date,
       count(DISTINCT msg_date) AS active_days, coalesce(sum(c.msg_count), 0)::BIGINT AS msg_count,
       CASE WHEN active_days = 0 THEN 'never'
            WHEN last_date <= DATE '{AS_OF}' - 7 THEN 'silent'
            WHEN first_date > DATE '{AS_OF}' - 30 THEN 'new' ELSE 'active' END AS status
FROM syslog_host h
LEFT JOIN syslog_msg_stat c ON c.id_host = h.id AND c.msg_date <= '{AS_OF}' AND c.msg_count > 0
GROUP BY h.name
"""


def top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 (host, app) pairs by message count for each day."""
    snapshot = Snapshot(spark, data_dir)
    return volume.find_top_talkers(snapshot.counts, snapshot.hosts, snapshot.apps)


TOP_TALKERS_SQL = f"""
WITH {NAMED_COUNTS_SQL}
SELECT msg_date, (row_number() OVER (PARTITION BY msg_date ORDER BY msg_count DESC, id))::INT
           AS place,
       host, app, msg_count, msg_count / sum(msg_count) OVER (PARTITION BY msg_date) AS day_share
FROM counts WHERE host IS NOT NULL AND msg_count > 0 QUALIFY place <= 10
"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a host's volume spiked above its trailing 28-day baseline."""
    snapshot = Snapshot(spark, data_dir)
    return volume.detect_volume_spikes(snapshot.counts, snapshot.hosts)


VOLUME_SPIKES_SQL = f"""
WITH {NAMED_COUNTS_SQL},
totals AS (
    SELECT host, msg_date, sum(msg_count) AS total FROM counts WHERE host IS NOT NULL GROUP BY ALL),
judged AS (
    SELECT *, msg_date - unnest(range(1, 29))::INT AS earlier
    FROM (FROM totals QUALIFY msg_date >= min(msg_date) OVER (PARTITION BY host) + 28)),
baselines AS (
    SELECT j.host, j.msg_date, j.total, coalesce(t.total, 0) AS n
    FROM judged j LEFT JOIN totals t ON t.host = j.host AND t.msg_date = j.earlier)
SELECT host, msg_date, total::BIGINT AS msg_count, avg(n) AS baseline_mean,
       stddev_pop(n) AS baseline_sd
FROM baselines GROUP BY host, msg_date, total
HAVING total >= 10 AND total > baseline_mean + 3 * baseline_sd + 1e-9
"""


def weekly_app_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's weekly message volume and week-over-week growth."""
    snapshot = Snapshot(spark, data_dir)
    return volume.compute_weekly_app_volume(snapshot.counts, snapshot.apps)


WEEKLY_APP_VOLUME_SQL = f"""
WITH {NAMED_COUNTS_SQL},
weeks AS (
    SELECT app, date_trunc('week', msg_date)::DATE AS week_start,
           sum(msg_count)::BIGINT AS msg_count, count(DISTINCT id_host) AS host_count
    FROM counts GROUP BY ALL)
SELECT w.*, coalesce(p.msg_count, 0) AS previous_count,
       (w.msg_count - p.msg_count) / nullif(p.msg_count, 0) AS growth
FROM weeks w
LEFT JOIN weeks p ON p.app IS NOT DISTINCT FROM w.app AND p.week_start = w.week_start - 7
"""


def exclusion_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data excluding each host or app name would remove."""
    snapshot = Snapshot(spark, data_dir)
    return volume.find_exclusion_candidates(
        snapshot.messages, snapshot.hosts, snapshot.apps, snapshot.severities
    )


EXCLUSION_CANDIDATES_SQL = f"""
WITH {NAMED_MESSAGES_SQL}
SELECT name, count(*) AS msg_count, sum(strlen(msg))::BIGINT AS text_bytes,
       count(*) FILTER (is_error) AS error_count,
       count(*) / (SELECT count(*) FROM syslog_msg) AS msg_share
FROM (SELECT id, msg, is_error, {ascii_lower_sql("host")} AS name FROM named WHERE host IS NOT NULL
      UNION SELECT id, msg, is_error, {ascii_lower_sql("app")} FROM named WHERE app != '')
GROUP BY name
"""


def forecast_host_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each host's daily volume two weeks ahead and return it alongside the actuals."""
    snapshot = Snapshot(spark, data_dir)
    return volume.forecast_host_volume(snapshot.counts, snapshot.hosts, FORECAST_START)


def cluster_hosts_by_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts into four peer groups by their hour-of-day activity profile."""
    snapshot = Snapshot(spark, data_dir)
    return behaviour.cluster_hosts_by_hourly_activity(snapshot.messages, snapshot.hosts)


def unusual_host_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each (host, hour) by how anomalous its message mix is for that host."""
    snapshot = Snapshot(spark, data_dir)
    return behaviour.score_hourly_anomalies(
        snapshot.messages, snapshot.hosts, snapshot.apps, snapshot.severities
    )
