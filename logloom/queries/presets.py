"""Parameters, scratch helpers and SQL fragments shared by the predefined jobs."""

from __future__ import annotations

import string
from datetime import datetime

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from logloom.functions.text import to_hex
from logloom.plans.maintenance import adopt
from logloom.schemas import LOG_FILES
from logloom.settings import ImportSettings
from logloom.sources import filesystem
from logloom.sources.log_folder import LogFolder
from logloom.sources.scratch import scratch_folder
from logloom.sources.store import Snapshot, Store

SETTINGS = ImportSettings(excluded=("lab-probe", "clockd"), assumed_year=2024)
RUN_TIME = datetime(2024, 1, 8)
DATABASE_URL_SETTING = "spark.logloom.database.url"


def restore_log_folder(snapshot: Snapshot) -> LogFolder:
    """Restore the snapshot's log files to a scratch folder."""
    folder = LogFolder(snapshot.spark, scratch_folder(snapshot.spark, "logs"))
    folder.write_files(snapshot.read(LOG_FILES))
    return folder


def create_scratch_store(spark: SparkSession) -> Store:
    return Store(spark, scratch_folder(spark, "store"))


def restore_store(snapshot: Snapshot, with_staging: bool = False) -> Store:
    """Restore the snapshot's tables to a writable scratch store."""
    return adopt(snapshot, create_scratch_store(snapshot.spark), with_staging)


def database_url(spark: SparkSession) -> str:
    """Return the JDBC URL configured by `DATABASE_URL_SETTING`.

    If it is unset, local sessions fall back to embedded Derby, which ships with Spark.
    """
    if configured_url := spark.conf.get(DATABASE_URL_SETTING, None):
        return configured_url
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {DATABASE_URL_SETTING} to a database that all executors can reach"
        )
    _, folder = filesystem.resolve(scratch_folder(spark, "database"))
    SparkContext.setSystemProperty("derby.stream.error.file", f"{folder}/derby.log")
    return f"jdbc:derby:{folder}/staging;create=true"


def with_hex_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("file_hash", to_hex("file_hash"))


def ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def seconds_between_sql(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1e6)::BIGINT"


IS_EXCLUDED_SQL = f"""coalesce({ascii_lower_sql("host")} IN {SETTINGS.excluded}
    OR {ascii_lower_sql("app")} IN {SETTINGS.excluded}, false)"""

# All stored messages with their date, left-joined to the dictionaries to resolve names.
NAMED_MESSAGES_SQL = """named AS (
    SELECT m.*, m.created_on::DATE AS msg_date, f.name AS facility, s.name AS severity,
           h.name AS host, a.name AS app, p.name AS payload_type,
           coalesce(s.name IN ('emerg', 'alert', 'crit', 'err'), false) AS is_error
    FROM syslog_msg m
    LEFT JOIN syslog_facility f ON f.id = m.id_facility
    LEFT JOIN syslog_severity s ON s.id = m.id_severity
    LEFT JOIN syslog_host h ON h.id = m.id_host
    LEFT JOIN syslog_app a ON a.id = m.id_app
    LEFT JOIN syslog_payload_type p ON p.id = m.id_payload_type)"""

NAMED_COUNTS_SQL = """counts AS (
    SELECT c.*, h.name AS host, a.name AS app
    FROM syslog_msg_stat c
    LEFT JOIN syslog_host h ON h.id = c.id_host
    LEFT JOIN syslog_app a ON a.id = c.id_app)"""
