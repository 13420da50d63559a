"""Jobs for searching messages and monitoring host health."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logloom.analytics import errors, outages, search
from logloom.functions.priority import ERROR_SEVERITIES
from logloom.queries.presets import (
    NAMED_MESSAGES_SQL,
    ascii_lower_sql,
    seconds_between_sql,
)
from logloom.schemas import PROBE_MESSAGES
from logloom.sources.store import Snapshot

SEARCH_START = datetime(2023, 12, 1, 6)
SEARCH_END = datetime(2023, 12, 15, 18)
SEARCH_LEVELS = (*ERROR_SEVERITIES, "warning")
SEARCH_TEXT = "timeout"
ROOT_HOST = "core-gw"


def search_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warnings and errors containing "timeout" in the first half of December 2023."""
    snapshot = Snapshot(spark, data_dir)
    tables = snapshot.messages, snapshot.hosts, snapshot.apps, snapshot.severities
    return search.search_messages(
        *tables, SEARCH_TEXT, SEARCH_START, SEARCH_END, SEARCH_LEVELS
    )


SEARCH_MESSAGES_SQL = f"""
WITH {NAMED_MESSAGES_SQL}
SELECT id, created_on, host, app, severity, pid, msg_id, msg FROM named
WHERE created_on >= '{SEARCH_START}' AND created_on < '{SEARCH_END}' AND host IS NOT NULL
  AND severity IN {SEARCH_LEVELS} AND contains({ascii_lower_sql("msg")}, '{SEARCH_TEXT}')
"""


def latest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 messages for each host."""
    snapshot = Snapshot(spark, data_dir)
    return search.get_latest_messages(snapshot.messages, snapshot.hosts, snapshot.apps)


LATEST_MESSAGES_SQL = f"""
WITH {NAMED_MESSAGES_SQL}
SELECT host, (row_number() OVER (PARTITION BY host ORDER BY created_on DESC, id DESC))::INT
           AS recency, id, created_on, app, msg
FROM named WHERE host IS NOT NULL QUALIFY recency <= 20
"""


def sample_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified sample of 50 messages per host, so low-volume hosts are represented."""
    return search.sample_per_host(Snapshot(spark, data_dir).messages)


def error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages a host logged immediately before and after each critical message."""
    snapshot = Snapshot(spark, data_dir)
    return search.get_error_context(snapshot.messages, snapshot.severities)


ERROR_CONTEXT_SQL = f"""
WITH {NAMED_MESSAGES_SQL},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY id_host ORDER BY created_on, id) AS place FROM named),
wanted AS (
    SELECT id, id_host, place, unnest(range(-3, 4))::INT AS distance
    FROM placed WHERE severity IN ('emerg', 'alert', 'crit'))
SELECT w.id AS trigger_id, distance, m.id, m.id_host, m.created_on, m.severity, m.msg
FROM wanted w JOIN placed m ON m.id_host = w.id_host AND m.place = w.place + distance
"""


def collapse_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each run of consecutive duplicate messages from a host into one row."""
    return search.collapse_repeats(Snapshot(spark, data_dir).messages)


COLLAPSE_REPEATS_SQL = """
SELECT first(id ORDER BY created_on, id) AS first_id, id_host, id_app, id_severity, msg,
       min(created_on) AS first_on, max(created_on) AS last_on, count(*) AS repeat_count
FROM (SELECT *, row_number() OVER (PARTITION BY id_host ORDER BY created_on, id) - row_number()
             OVER (PARTITION BY id_host, id_app, id_severity, msg ORDER BY created_on, id) AS run
      FROM syslog_msg)
GROUP BY id_host, id_app, id_severity, msg, run
"""


def severity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and distinct hosts by facility and severity, with subtotals."""
    snapshot = Snapshot(spark, data_dir)
    return errors.compute_severity_breakdown(
        snapshot.messages, snapshot.facilities, snapshot.severities
    )


SEVERITY_BREAKDOWN_SQL = f"""
WITH {NAMED_MESSAGES_SQL}
SELECT facility, severity, count(*) AS msg_count, count(DISTINCT id_host) AS host_count,
       min(created_on) AS first_on, max(created_on) AS last_on
FROM named WHERE facility || severity IS NOT NULL GROUP BY CUBE (facility, severity)
"""


def hourly_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's hourly error count and rolling 24-hour error rate."""
    snapshot = Snapshot(spark, data_dir)
    return errors.compute_hourly_error_rate(
        snapshot.messages, snapshot.hosts, snapshot.severities
    )


HOURLY_ERROR_RATE_SQL = f"""
WITH {NAMED_MESSAGES_SQL}
SELECT *, sum(error_count) OVER past / sum(msg_count) OVER past AS error_share_24h
FROM (SELECT host, date_trunc('hour', created_on) AS hour_start, count(*) AS msg_count,
             count(*) FILTER (is_error) AS error_count
      FROM named WHERE host IS NOT NULL GROUP BY ALL)
WINDOW past AS (PARTITION BY host ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
"""


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's errors into incidents using a 10-minute inactivity gap."""
    snapshot = Snapshot(spark, data_dir)
    return errors.sessionize_errors(
        snapshot.messages, snapshot.hosts, snapshot.severities
    )


ERROR_INCIDENTS_SQL = f"""
WITH {NAMED_MESSAGES_SQL},
gaps AS (
    SELECT *, created_on > lag(created_on) OVER (PARTITION BY host ORDER BY created_on, id)
              + INTERVAL 10 MINUTE AS starts
    FROM named WHERE is_error AND host IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY host ORDER BY created_on, id) AS incident
    FROM gaps)
SELECT host, min(created_on) AS started_on, max(created_on) AS ended_on, count(*) AS error_count,
       count(DISTINCT id_app) AS app_count,
       arg_min(severity, list_position(['emerg', 'alert', 'crit', 'err'], severity))
           AS worst_severity,
       first(msg ORDER BY created_on, id) AS first_msg
FROM numbered GROUP BY host, incident
"""


def process_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count PID changes per host, app and day to detect restarts and crash loops."""
    snapshot = Snapshot(spark, data_dir)
    return errors.count_process_restarts(
        snapshot.messages, snapshot.hosts, snapshot.apps
    )


PROCESS_RESTARTS_SQL = f"""
WITH {NAMED_MESSAGES_SQL},
restarts AS (
    SELECT * FROM named WHERE host || app IS NOT NULL AND pid IS NOT NULL
    QUALIFY pid != lag(pid) OVER (PARTITION BY host, app ORDER BY created_on, id))
SELECT host, app, msg_date, count(*) AS restart_count,
       count(*) FILTER (created_on <= previous + INTERVAL 5 MINUTE) AS rapid_count,
       last(pid ORDER BY created_on, id) AS last_pid
FROM (SELECT *, lag(created_on) OVER (PARTITION BY host, app ORDER BY created_on, id) AS previous
      FROM restarts)
GROUP BY ALL
"""


def logging_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 24 hours between a host's consecutive messages."""
    snapshot = Snapshot(spark, data_dir)
    return errors.find_logging_gaps(snapshot.messages, snapshot.hosts)


LOGGING_GAPS_SQL = f"""
WITH {NAMED_MESSAGES_SQL}
SELECT host, created_on AS gap_start,
       lead(created_on) OVER (PARTITION BY host ORDER BY created_on, id) AS gap_end,
       {seconds_between_sql("gap_start", "gap_end")} AS gap_seconds, msg AS last_msg
FROM named WHERE host IS NOT NULL QUALIFY gap_end > gap_start + INTERVAL 24 HOUR
"""


def hosts_failing_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts whose error bursts are correlated in time."""
    snapshot = Snapshot(spark, data_dir)
    return outages.group_hosts_by_correlated_failures(
        snapshot.messages, snapshot.severities
    )


HOSTS_FAILING_TOGETHER_SQL = f"""
WITH RECURSIVE {NAMED_MESSAGES_SQL},
failing AS (
    SELECT *, count(*) OVER (PARTITION BY id_host) AS slots
    FROM (SELECT id_host, time_bucket(INTERVAL 5 MINUTE, created_on) AS slot
          FROM named WHERE is_error GROUP BY id_host, slot HAVING count(*) >= 3)),
links AS (
    SELECT x.id_host AS a, y.id_host AS b
    FROM failing x JOIN failing y ON x.slot = y.slot AND x.id_host != y.id_host
    GROUP BY a, b, x.slots, y.slots
    HAVING count(*) >= 2 AND 4 * count(*) >= x.slots + y.slots - count(*)),
reach(id_host, other) AS (
    SELECT a, a FROM links UNION SELECT id_host, b FROM reach JOIN links ON a = other)
SELECT id_host, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE a = id_host) AS link_count
FROM reach GROUP BY id_host
"""


def dependent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all hosts that depend directly or transitively on the core gateway."""
    snapshot = Snapshot(spark, data_dir)
    return outages.find_dependent_hosts(snapshot.messages, snapshot.hosts, ROOT_HOST)


DEPENDENT_HOSTS_SQL = f"""
WITH RECURSIVE {NAMED_MESSAGES_SQL},
needs AS MATERIALIZED (
    SELECT DISTINCT host, word[10:] AS upstream
    FROM (SELECT host, unnest(string_split(msg, ' ')) AS word FROM named)
    WHERE starts_with(word, 'upstream=') AND upstream != host),
chains(host, hops, via_host) USING KEY (host) AS (
    SELECT DISTINCT name, 0, NULL::VARCHAR FROM syslog_host WHERE name = '{ROOT_HOST}'
    UNION ALL
    SELECT n.host, min(c.hops) + 1, min(c.host) FROM chains c JOIN needs n ON n.upstream = c.host
    WHERE n.host NOT IN (SELECT host FROM recurring.chains) GROUP BY n.host)
FROM chains
"""


def incident_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most likely root-cause hosts for each multi-host outage."""
    snapshot = Snapshot(spark, data_dir)
    return outages.rank_root_causes(
        snapshot.messages, snapshot.hosts, snapshot.severities
    )


def probe_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the `incident_root_causes` analysis on outages reported by host health probes."""
    snapshot = Snapshot(spark, data_dir)
    return outages.rank_root_causes(
        snapshot.read(PROBE_MESSAGES), snapshot.hosts, snapshot.severities
    )
