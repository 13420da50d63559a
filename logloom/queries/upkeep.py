"""Jobs for store views, exports, maintenance and data quality audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.analytics import audit
from logloom.operators import counts, integrity, views
from logloom.operators.retention import get_batch_days
from logloom.plans import exporting, maintenance
from logloom.queries.batches import CUTOFF_SQL
from logloom.queries.presets import (
    IS_EXCLUDED_SQL,
    NAMED_COUNTS_SQL,
    NAMED_MESSAGES_SQL,
    RUN_TIME,
    SETTINGS,
    ascii_lower_sql,
    create_scratch_store,
    restore_store,
    seconds_between_sql,
)
from logloom.schemas import MESSAGES, NAMES
from logloom.sources.log_folder import LogFolder
from logloom.sources.scratch import scratch_folder
from logloom.sources.store import Snapshot, union_dictionaries

WRONG_IMPORTS = datetime(2023, 12, 15), datetime(2023, 12, 31)


def message_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``v_syslog_msg``, the messages joined to their dimension names."""
    views.message_view(Snapshot(spark, data_dir)).createOrReplaceTempView(
        views.MESSAGE_VIEW
    )
    return spark.table(views.MESSAGE_VIEW)


MESSAGE_VIEW_SQL = f"""
WITH {NAMED_MESSAGES_SQL}
SELECT created_on, facility, severity, host, app, pid, msg_id, msg, payload_type
FROM named WHERE facility || severity || host || payload_type IS NOT NULL
"""


def stats_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``v_syslog_msg_stat``, the daily counts with host and app names."""
    views.stats_view(Snapshot(spark, data_dir)).createOrReplaceTempView(
        views.STATS_VIEW
    )
    return spark.table(views.STATS_VIEW)


STATS_VIEW_SQL = f"""
WITH {NAMED_COUNTS_SQL} SELECT id, host, app, msg_date, msg_count FROM counts WHERE host IS NOT NULL
"""


def expire_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention, counting the staged batch's days; return daily counts before and after."""
    snapshot = Snapshot(spark, data_dir)
    store = create_scratch_store(spark)
    with store.changes():
        store.copy_in(MESSAGES, snapshot.messages)
    maintenance.expire_days(
        store, SETTINGS.days_to_keep, get_batch_days(snapshot.staging)
    )
    return (
        snapshot.messages.selectExpr(
            "msg_date", "1L AS before", "0L AS after", "0L AS counted"
        )
        .union(store.messages.selectExpr("msg_date", "0L", "1L", "0L"))
        .union(snapshot.counts.selectExpr("msg_date", "0L", "0L", "msg_count"))
        .groupBy("msg_date")
        .sum()
        .toDF("msg_date", "rows_before", "rows_after", "counted")
    )


EXPIRE_DAYS_SQL = f"""
WITH {CUTOFF_SQL}
SELECT msg_date, coalesce(stored, 0) AS rows_before,
       if(msg_date >= (FROM cutoff), rows_before, 0) AS rows_after,
       coalesce(total, 0)::BIGINT AS counted
FROM (SELECT created_on::DATE AS msg_date, count(*) AS stored FROM syslog_msg GROUP BY ALL)
FULL JOIN (SELECT msg_date, sum(msg_count) AS total FROM syslog_msg_stat GROUP BY ALL)
USING (msg_date)
"""


def purge_excluded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete messages from excluded hosts and apps; return daily removed and retained counts."""
    snapshot = Snapshot(spark, data_dir)
    store = create_scratch_store(spark)
    with store.changes():
        store.copy_in(MESSAGES, snapshot.messages)
        store.append(
            NAMES, union_dictionaries({"host": snapshot.hosts, "app": snapshot.apps})
        )
    removed_df = maintenance.purge_excluded(store, SETTINGS.excluded)
    retained_df = store.messages.groupBy("msg_date").agg(
        F.count("*").alias("kept_rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    return removed_df.join(retained_df, "msg_date", "full").fillna(
        {"removed_rows": 0, "kept_rows": 0}
    )


PURGE_EXCLUDED_SQL = f"""
WITH {NAMED_MESSAGES_SQL}
SELECT msg_date, count(*) - count(kept_id) AS removed_rows, count(kept_id) AS kept_rows,
       min(kept_id) AS min_id, max(kept_id) AS max_id
FROM (SELECT msg_date, if({IS_EXCLUDED_SQL}, NULL, id) AS kept_id FROM named)
GROUP BY msg_date
"""


def undo_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back files imported during `WRONG_IMPORTS`; return row counts per day, host and app."""
    store = restore_store(Snapshot(spark, data_dir))
    removed_df = maintenance.withdraw_files(store, *WRONG_IMPORTS)
    sum_cols = {
        "removed_rows": "removed_rows",
        "stored_rows": "stored_rows",
        "counted": "msg_count",
    }
    return (
        counts.join_counts_with_stored_rows(store.messages, store.counts)
        .unionByName(removed_df, allowMissingColumns=True)
        .groupBy(*counts.COUNT_KEYS)
        .agg(
            *(
                F.zeroifnull(F.sum(column)).alias(name)
                for name, column in sum_cols.items()
            )
        )
    )


UNDO_IMPORT_SQL = f"""
WITH messages AS (
    SELECT created_on::DATE AS msg_date, id_host, id_app, id_file IN (
        SELECT id FROM syslog_file_imported WHERE is_complete
           AND completed_on >= '{WRONG_IMPORTS[0]}' AND completed_on < '{WRONG_IMPORTS[1]}') AS goes
    FROM syslog_msg)
SELECT msg_date, id_host, id_app, count(*) FILTER (goes) AS removed_rows,
       count(*) FILTER (NOT goes) AS stored_rows,
       greatest(coalesce(sum(msg_count), 0) - removed_rows, if(removed_rows > 0, 0, NULL))::BIGINT
           AS counted
FROM (FROM messages UNION ALL BY NAME FROM syslog_msg_stat) GROUP BY msg_date, id_host, id_app
"""


def export_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored messages as rotated RFC 5424 log files and read their lines back."""
    folder = LogFolder(spark, scratch_folder(spark, "export"))
    exporting.export_messages(Snapshot(spark, data_dir), folder)
    return exporting.read_export(folder)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by counting orphan rows for each of the eight foreign keys."""
    snapshot = Snapshot(spark, data_dir)
    return integrity.orphan_report(
        snapshot.messages, snapshot.counts, snapshot.ledger, snapshot.names
    )


CHECK_REFERENCES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name, count(*) AS checked_rows,
           count(*) FILTER (p.id IS NULL) AS orphan_rows,
           count(DISTINCT {key}) FILTER (p.id IS NULL) AS orphan_values,
           min(t.id) FILTER (p.id IS NULL) AS first_orphan_id
    FROM {table} t LEFT JOIN syslog_{key[3:].replace("file", "file_imported")} p ON p.id = {key}
    WHERE {key} IS NOT NULL"""
    for table, keys in integrity.FOREIGN_KEYS.items()
    for key in keys
)


def reconcile_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily counts that don't match the number of stored messages."""
    snapshot = Snapshot(spark, data_dir)
    return counts.reconcile_daily_counts(snapshot.messages, snapshot.counts)


RECONCILE_DAILY_COUNTS_SQL = """
WITH stored AS (
    SELECT created_on::DATE AS msg_date, id_host, id_app, count(*) AS n
    FROM syslog_msg GROUP BY ALL),
running AS (
    SELECT msg_date, id_host, id_app, sum(msg_count)::BIGINT AS n FROM syslog_msg_stat
    WHERE msg_date >= (SELECT min(msg_date) FROM stored) GROUP BY ALL)
SELECT coalesce(s.msg_date, r.msg_date) AS msg_date, coalesce(s.id_host, r.id_host) AS id_host,
       coalesce(s.id_app, r.id_app) AS id_app, coalesce(s.n, 0) AS stored_rows,
       coalesce(r.n, 0) AS counted, counted - stored_rows AS difference
FROM stored s FULL JOIN running r
  ON s.msg_date = r.msg_date AND s.id_host = r.id_host AND s.id_app IS NOT DISTINCT FROM r.id_app
WHERE difference != 0
"""


def messages_loaded_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate messages loaded from overlapping files."""
    return audit.find_cross_file_duplicates(Snapshot(spark, data_dir).messages)


MESSAGES_LOADED_TWICE_SQL = """
SELECT id, id_file, first(id_file) OVER same AS first_file, first(id) OVER same AS first_id
FROM syslog_msg
WINDOW same AS (PARTITION BY id_facility, id_severity, created_on, id_host, id_payload_type, id_app,
                             pid, msg_id, msg ORDER BY id_file, id)
QUALIFY id_file != first_file
"""


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group imported files that share messages so they can be reloaded together."""
    return audit.group_overlapping_files(Snapshot(spark, data_dir).messages)


OVERLAPPING_FILE_GROUPS_SQL = f"""
WITH RECURSIVE twice AS ({MESSAGES_LOADED_TWICE_SQL}),
links AS (
    SELECT id_file AS a, first_file AS b FROM twice UNION SELECT first_file, id_file FROM twice),
reach(id_file, other) AS (
    SELECT id_file, id_file FROM syslog_msg
    UNION SELECT id_file, b FROM reach JOIN links ON a = other)
SELECT id_file, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id_file
"""


def missing_rollover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing files from gaps in the rollover sequence numbers of imported files."""
    return audit.find_missing_rollover_files(Snapshot(spark, data_dir).ledger)


MISSING_ROLLOVER_FILES_SQL = r"""
WITH present AS (
    SELECT DISTINCT left(file_path, greatest(length(file_path) - length(name) - 1, 0)) AS folder,
           name[8:17] AS day_label, coalesce(try_cast(name[19:] AS INT), 0) AS number
    FROM (SELECT *, split_part(file_path, '/', -1) AS name FROM syslog_file_imported)
    WHERE is_complete AND regexp_full_match(name, 'syslog_\d{4}_\d\d_\d\d(\.\d{1,9})?'))
SELECT folder, day_label,
       lag(number, 1, -1) OVER (PARTITION BY folder, day_label ORDER BY number) + 1
           AS first_missing,
       number - 1 AS last_missing
FROM present QUALIFY first_missing <= last_missing
"""


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics on the lag between event time and import completion."""
    snapshot = Snapshot(spark, data_dir)
    return audit.compute_ingest_lag(snapshot.messages, snapshot.ledger)


INGEST_LAG_SQL = f"""
SELECT msg_date, len(lags) AS msg_count, lags[(50 * msg_count + 99) // 100] AS p50_seconds,
       lags[(95 * msg_count + 99) // 100] AS p95_seconds, lags[-1] AS max_seconds, over_one_day
FROM (SELECT msg_date, list(lag ORDER BY lag) AS lags, count(*) FILTER (lag > 86400) AS over_one_day
      FROM (SELECT created_on::DATE AS msg_date, {seconds_between_sql("created_on", "completed_on")} AS lag
            FROM syslog_msg JOIN syslog_file_imported f ON f.id = id_file
            WHERE is_complete AND completed_on IS NOT NULL)
      GROUP BY msg_date)
"""


def lagging_host_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clock lag by counting each host's out-of-order timestamps within a file."""
    snapshot = Snapshot(spark, data_dir)
    return audit.detect_host_clock_lag(snapshot.messages, snapshot.hosts)


LAGGING_HOST_CLOCKS_SQL = f"""
WITH {NAMED_MESSAGES_SQL},
steps AS (
    SELECT host, lag(created_on) OVER (PARTITION BY id_file ORDER BY id) AS previous,
           if(previous > created_on + INTERVAL 60 SECOND,
              {seconds_between_sql("created_on", "previous")}, NULL) AS step
    FROM named)
SELECT host, count(*) AS msg_count, count(step) AS backward_count,
       count(step) / count(*) AS backward_share, max(step) AS max_step_seconds
FROM steps WHERE host IS NOT NULL GROUP BY host
"""


def future_dated_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts whose future-dated staged messages would make retention expire valid days."""
    snapshot = Snapshot(spark, data_dir)
    return audit.find_future_dated_hosts(snapshot.staging, snapshot.ledger, RUN_TIME)


FUTURE_DATED_HOSTS_SQL = f"""
SELECT host, count(*) AS msg_count, count(DISTINCT created_on::DATE) AS future_days,
       max(created_on::DATE - arrived)::INT AS max_days_ahead
FROM (SELECT *, coalesce(inserted_on, '{RUN_TIME}')::DATE AS arrived
      FROM syslog_msg_import LEFT JOIN syslog_file_imported USING (file_hash))
WHERE created_on::DATE > arrived GROUP BY host
"""


def host_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find host names that differ from a higher-volume host only in case or domain."""
    snapshot = Snapshot(spark, data_dir)
    return audit.find_host_aliases(snapshot.counts, snapshot.hosts)


HOST_ALIASES_SQL = f"""
SELECT host, first(host) OVER (PARTITION BY {ascii_lower_sql("short")}
                               ORDER BY msg_count DESC, host) AS main_host, msg_count
FROM (SELECT name AS host, coalesce(sum(msg_count), 0)::BIGINT AS msg_count,
             if(regexp_matches(name, '^[0-9.]+$|:'), name, split_part(name, '.', 1)) AS short
      FROM syslog_host h LEFT JOIN syslog_msg_stat ON id_host = h.id GROUP BY name)
QUALIFY host != main_host
"""
