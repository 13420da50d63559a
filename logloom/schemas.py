"""Explicit schemas for all tables. Schema inference is never used.

Timestamps are ``timestamp_ntz`` in UTC (``local_ts`` holds the local time as logged), so no
result depends on the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, partition column and sort order."""

    name: str
    schema: str
    partition: str | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self.types.items())
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame, built so the optimizer can eliminate joins against it."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {c}" for c, dtype in self.types.items()
        )
        return spark.range(1).selectExpr(*null_exprs).limit(0)


# Input feeds: whole files, raw lines and parsed records.
LOG_FILES = Table(
    "log_files", "file_path string, modified_on timestamp_ntz, content binary"
)
LOG_LINES = Table("log_lines", "file_path string, line_no bigint, line string")
LOG_RECORDS = Table(
    "log_records",
    "file_path string, line_no bigint, file_hash binary, pri int, local_ts timestamp_ntz, "
    "offset_minutes int, host string, app string, proc_id string, msg_id string, msg string, "
    "payload_type string",
)

# Additional feeds: redelivered files, lines in other log formats, health probes and audit trails.
RESENT_RECORDS = Table("resent_records", LOG_RECORDS.schema)
FOREIGN_LINES = Table("foreign_lines", LOG_LINES.schema)
PROBE_MESSAGES = Table(
    "probe_msg",
    "id bigint, created_on timestamp_ntz, id_host bigint, id_severity bigint, msg string",
)
AUDIT_MESSAGES = Table("audit_msg", "id bigint, id_app bigint, msg string")

# Cleaned messages staged for publishing. STAGED_LINES adds the source file path and line number.
STAGING = Table(
    "syslog_msg_import",
    "file_hash binary, facility string, severity string, created_on timestamp_ntz, host string, "
    "payload_type string, app string, pid int, msg_id int, msg string",
)
STAGED_LINES = Table(
    "staged_lines", f"file_path string, line_no bigint, {STAGING.schema}"
)
# In a store, ``row_no`` is unique within the batch and increases with line order within a file.
NUMBERED_STAGING = Table(STAGING.name, f"{STAGING.schema}, row_no bigint")

# The star schema.
MESSAGES = Table(
    "syslog_msg",
    "id bigint, id_file bigint, id_facility bigint, id_severity bigint, created_on timestamp_ntz, "
    "id_host bigint, id_payload_type bigint, id_app bigint, pid int, msg_id int, msg string, "
    "msg_date date",
    partition="msg_date",
    sort_by=("id_host", "created_on"),
)
COUNTS = Table(
    "syslog_msg_stat",
    "id bigint, id_host bigint, id_app bigint, msg_date date, msg_count bigint",
    partition="msg_date",
    sort_by=("id_host",),
)
LEDGER = Table(
    "syslog_file_imported",
    "id bigint, file_hash binary, is_complete boolean, inserted_on timestamp_ntz, "
    "completed_on timestamp_ntz, file_path string",
    partition="is_complete",
)
NAMES = Table(
    "syslog_name", "dictionary string, id bigint, name string", partition="dictionary"
)
DICTIONARIES = ("facility", "severity", "host", "payload_type", "app")

# Lines that an import ``rejected`` or ``repaired``, and files that produced no messages.
FLAGGED_LINES = Table(
    "flagged_lines",
    "flag string, file_path string, line_no bigint, file_hash binary, reason string, "
    "rejects_file boolean, line string, repair string, local_ts timestamp_ntz, "
    "fixed_ts timestamp_ntz",
    partition="flag",
)
REFUSED_FILES = Table(
    "refused_files",
    "file_path string, size_bytes bigint, file_hash binary, outcome string",
    partition="outcome",
)

# File metadata cached by earlier imports, so unchanged files don't need to be reopened. The
# last four columns are null unless the file's lines were read.
FILE_NOTES = Table(
    "file_notes",
    "file_path string, size_bytes bigint, modified_on timestamp_ntz, file_hash binary, "
    "reading_rules string, rejects_file boolean, staged_rows bigint, newest_day date",
)

# Maximum length of each string column of a message, in code points.
MAX_LENGTHS = {
    "facility": 64,
    "severity": 64,
    "host": 255,
    "app": 255,
    "payload_type": 16,
    "msg": 8096,
}
