"""Jobs that analyze message text: templates, fields and statistics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logloom.analytics import classification, estimates, security, templates
from logloom.queries.presets import (
    NAMED_MESSAGES_SQL,
    create_scratch_store,
    seconds_between_sql,
)
from logloom.schemas import AUDIT_MESSAGES
from logloom.sources.store import Snapshot

RECENT_START = datetime(2023, 12, 25)
TRAINING_END = datetime(2023, 12, 15)

TEMPLATE_SQL = "regexp_replace(msg, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g')"


def _extract_field_sql(name: str) -> str:
    matching_tokens = (
        f"[word FOR word IN string_split(msg, ' ') IF starts_with(word, '{name}=')]"
    )
    return f"{matching_tokens}[1][{len(name) + 2}:]"


def message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each app's message templates, masking tokens that contain digits."""
    snapshot = Snapshot(spark, data_dir)
    return templates.summarize_templates(snapshot.messages, snapshot.apps)


MESSAGE_TEMPLATES_SQL = f"""
WITH {NAMED_MESSAGES_SQL}
SELECT app, {TEMPLATE_SQL} AS template, count(*) AS msg_count,
       count(DISTINCT id_host) AS host_count, min(created_on) AS first_on,
       max(created_on) AS last_on, arg_min(msg, id) AS example
FROM named GROUP BY ALL
"""


def new_templates_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find templates that a previously seen host first logged on or after `RECENT_START`."""
    snapshot = Snapshot(spark, data_dir)
    return templates.find_new_templates_by_host(
        snapshot.messages, snapshot.hosts, RECENT_START
    )


NEW_TEMPLATES_BY_HOST_SQL = f"""
WITH {NAMED_MESSAGES_SQL},
masked AS (SELECT host, created_on, {TEMPLATE_SQL} AS template FROM named),
earlier AS (FROM masked WHERE created_on < '{RECENT_START}')
SELECT host, template, min(created_on) AS first_on, count(*) AS msg_count,
       template NOT IN (SELECT template FROM earlier) AS new_to_fleet
FROM masked WHERE host IN (SELECT host FROM earlier)
GROUP BY host, template HAVING first_on >= '{RECENT_START}'
"""


def mine_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message a learned template, whose variable tokens need not contain digits."""
    snapshot = Snapshot(spark, data_dir)
    return templates.mine_templates(snapshot.messages, snapshot.apps)


def mine_audit_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `mine_templates`, but for audit logs, whose variable tokens are mostly names and paths.

    All apps are pooled because there are too few messages without an app to mine them separately.
    """
    snapshot = Snapshot(spark, data_dir)
    pooled = snapshot.read(AUDIT_MESSAGES).selectExpr(
        "id", "msg", "CAST(NULL AS bigint) AS id_app"
    )
    return templates.mine_templates(pooled, snapshot.apps).drop("app")


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ``name=value`` pairs from all messages, one per row."""
    return templates.extract_fields(Snapshot(spark, data_dir).messages)


EXTRACT_FIELDS_SQL = """
SELECT id, word_no::INT AS word_no, split_part(word, '=', 1) AS field_name,
       word[length(field_name) + 2:] AS field_value
FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
      FROM (SELECT id, regexp_extract_all(msg, '[^ ]+') AS words FROM syslog_msg))
WHERE regexp_matches(word, '^[A-Za-z_][A-Za-z0-9_]*=')
"""


def failed_login_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses with at least ten failed logins in a ten-minute sliding window, by day."""
    return security.detect_failed_login_bursts(Snapshot(spark, data_dir).messages)


FAILED_LOGIN_BURSTS_SQL = f"""
WITH failures AS (
    SELECT id_host, created_on, {_extract_field_sql("from")} AS address
    FROM syslog_msg WHERE starts_with(msg, 'login failed ') AND address != ''),
loaded AS (
    SELECT *, count(*) OVER (PARTITION BY address ORDER BY epoch_us(created_on)
                             RANGE 599999999 PRECEDING) AS recent
    FROM failures)
SELECT address, created_on::DATE AS msg_date, max(recent) AS peak_load,
       min(created_on) FILTER (recent >= 10) AS first_alert_on, count(*) AS failure_count,
       count(DISTINCT id_host) AS host_count
FROM loaded GROUP BY ALL HAVING peak_load >= 10
"""


def login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build login sessions with their start time, end time and duration."""
    return security.build_login_sessions(Snapshot(spark, data_dir).messages)


LOGIN_SESSIONS_SQL = f"""
WITH events AS (
    SELECT *, starts_with(msg, 'session opened ') AS opens,
           row_number() OVER (PARTITION BY id_host, pid ORDER BY created_on, id) AS place
    FROM syslog_msg WHERE opens OR starts_with(msg, 'session closed ')),
openings AS (SELECT *, {_extract_field_sql("user")} AS user_name FROM events WHERE opens)
SELECT o.id AS open_id, o.id_host, o.pid, user_name, o.created_on AS opened_on, c.id AS close_id,
       c.created_on AS closed_on, {seconds_between_sql("opened_on", "closed_on")} AS duration_seconds
FROM openings o
LEFT JOIN events c ON c.id_host = o.id_host AND c.pid = o.pid AND c.place = o.place + 1
                  AND NOT c.opens
"""


def denies_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each firewall denial to the device that last leased its source address."""
    return security.attribute_denials_to_devices(Snapshot(spark, data_dir).messages)


DENIES_BY_DEVICE_SQL = f"""
WITH denials AS (
    SELECT id, id_host, created_on, nullif({_extract_field_sql("src")}, '') AS address
    FROM syslog_msg WHERE starts_with(msg, 'action=deny ')),
leases AS (
    SELECT id, id_host, created_on, {_extract_field_sql("addr")} AS addr, {_extract_field_sql("device")} AS device
    FROM syslog_msg WHERE starts_with(msg, 'lease granted ') AND addr != '' AND device != '')
SELECT d.*, l.id AS lease_id, l.device
FROM denials d
LEFT JOIN leases l ON l.id_host = d.id_host AND l.addr = d.address AND l.created_on <= d.created_on
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY l.created_on DESC, l.id DESC) = 1
"""


def approx_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct message texts per day and overall."""
    return estimates.estimate_distinct_texts(Snapshot(spark, data_dir).messages)


def approx_weekly_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct source addresses per day and week from stored daily sketches."""
    messages = Snapshot(spark, data_dir).messages
    return estimates.estimate_weekly_addresses(
        estimates.update_address_sketches(messages, create_scratch_store(spark))
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message length quantiles per app, to compare with the limit that rejects files."""
    snapshot = Snapshot(spark, data_dir)
    return estimates.compute_length_quantiles(snapshot.messages, snapshot.apps)


APPROX_LENGTH_QUANTILES_SQL = f"""
WITH {NAMED_MESSAGES_SQL}
SELECT app, len(lengths) AS msg_count, lengths[(50 * msg_count + 99) // 100] AS p50_length,
       lengths[(95 * msg_count + 99) // 100] AS p95_length,
       lengths[(99 * msg_count + 99) // 100] AS p99_length, lengths[-1] AS max_length
FROM (SELECT app, list_sort(list(length(msg)::INT)) AS lengths FROM named GROUP BY app)
"""


def approx_frequent_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact texts that each account for at least 0.1% of stored messages."""
    return estimates.find_frequent_texts(Snapshot(spark, data_dir).messages)


APPROX_FREQUENT_TEXTS_SQL = """
SELECT msg, count(*) AS estimated_count FROM syslog_msg
GROUP BY msg HAVING estimated_count * 1000 >= (SELECT count(*) FROM syslog_msg)
"""


def predict_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent message's severity from its text, alongside the reported severity."""
    snapshot = Snapshot(spark, data_dir)
    return classification.predict_severity(
        snapshot.messages, snapshot.severities, TRAINING_END
    )


def infer_missing_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the app for messages without one, and for recent messages as a holdout check."""
    snapshot = Snapshot(spark, data_dir)
    return classification.infer_missing_app(
        snapshot.messages, snapshot.apps, TRAINING_END
    )
