"""Jobs that turn files, archives or decoded records into validated staging rows.

Each job overwrites two tables in one release: staged lines and flagged lines (those that were
rejected or had their year repaired). Ledger checks and retention are not applied here.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.files import is_archive
from logloom.operators import cleaning
from logloom.operators.counts import compute_daily_counts
from logloom.operators.parsing import parse_messages
from logloom.operators.years import repair_years
from logloom.schemas import FLAGGED_LINES, LOG_RECORDS, STAGED_LINES, Table
from logloom.session import run_concurrently
from logloom.settings import ImportSettings
from logloom.sources.archives import unpack_archives
from logloom.sources.log_folder import LogFolder
from logloom.sources.releases import TableSet, rebalance_for_write
from logloom.sources.scratch import materialize, scratch_scope

DAMAGED_ARCHIVES = Table("damaged_archives", "file_path string, damage string")


def validate_lines(lines: DataFrame, settings: ImportSettings) -> DataFrame:
    """Parse lines once into a scratch table and validate them with `cleaning.validate_records`.

    The raw line is kept only for rows that may be quarantined: those with a validation error and
    those dated 29 February, which may not exist in the repaired year. A read ``error`` rejects the
    whole file.
    """
    validation_error = cleaning.field_validation_error()
    if "error" in lines.columns:
        validation_error = F.when(F.col("error").isNotNull(), "unreadable").otherwise(
            validation_error
        )
    is_leap_day = (F.month("local_ts") == 2) & (F.dayofmonth("local_ts") == 29)
    records = (
        _parse_and_filter_lines(lines, settings)
        .withColumn("fault", validation_error)
        .withColumn(
            "line", F.when(F.col("fault").isNotNull() | is_leap_day, F.col("line"))
        )
    )
    return cleaning.validate_records(materialize(records, "records"), excluded=())


def stage_files(
    folder: LogFolder, tables: TableSet, settings: ImportSettings
) -> DataFrame:
    """Stage every log file in the folder, including duplicates, and return the staged lines."""
    with scratch_scope(), tables.changes():
        files = materialize(folder.scan(settings.pattern), "files")
        lines = folder.read_lines(files, report_errors=True)
        return _write_staged(tables, validate_lines(lines, settings))


def stage_archives(
    folder: LogFolder, tables: TableSet, settings: ImportSettings
) -> DataFrame:
    """Stage the folder's gzip archives, for querying days that the store no longer retains.

    Corrupt archives produce no rows and are recorded in the `DAMAGED_ARCHIVES` table.
    """
    with scratch_scope(), tables.changes():
        archives = folder.list_files().filter(is_archive(settings.pattern))
        lines, corrupt_archives = unpack_archives(folder, archives)
        _, validated = run_concurrently(
            tables.spark,
            lambda: tables.replace(DAMAGED_ARCHIVES, corrupt_archives),
            lambda: validate_lines(lines, settings),
        )
        return _write_staged(tables, validated)


def stage_records(
    records: DataFrame, tables: TableSet, excluded: Collection[str]
) -> DataFrame:
    """Stage a stored table of decoded records and return the staged lines."""
    with scratch_scope(), tables.changes():
        return _write_staged(tables, _validate_records(records, excluded))


def quarantine_records(
    records: DataFrame, tables: TableSet, excluded: Collection[str]
) -> DataFrame:
    """Validate decoded records, write only the flagged lines and return the rejected ones."""
    with scratch_scope(), tables.changes():
        return _write_flagged(tables, _validate_records(records, excluded))


def count_lines(lines: DataFrame, settings: ImportSettings) -> DataFrame:
    """Count messages per UTC day, host and app from raw lines, without validating or storing."""
    required_columns = [
        "file_path",
        "line_no",
        "local_ts",
        "offset_minutes",
        "host",
        "app",
    ]
    timestamped = cleaning.require_timestamp(
        _parse_and_filter_lines(lines, settings)
    ).select(*required_columns)
    repaired = repair_years(materialize(timestamped, "timed-lines"))
    return compute_daily_counts(
        repaired.filter(F.col("created_on").isNotNull()), "host", "app"
    )


def _parse_and_filter_lines(lines: DataFrame, settings: ImportSettings) -> DataFrame:
    records = parse_messages(
        lines, settings.assumed_year, settings.assumed_offset_minutes
    )
    return cleaning.exclude_hosts_apps(records, settings.excluded)


def _validate_records(records: DataFrame, excluded: Collection[str]) -> DataFrame:
    """Validate decoded records, serializing rejected ones as JSON since they have no raw line."""
    fields = [
        c for c in LOG_RECORDS.columns if c not in ("file_path", "line_no", "file_hash")
    ]
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    line = F.when(
        F.col("reason").isNotNull(), F.to_json(F.struct(*fields), json_options)
    )
    return cleaning.validate_records(records, excluded).withColumn("line", line)


def _write_flagged(tables: TableSet, validated: DataFrame) -> DataFrame:
    """Write the flagged lines and return the rejected ones."""
    tables.replace(
        FLAGGED_LINES,
        rebalance_for_write(FLAGGED_LINES, cleaning.get_flagged_records(validated)),
    )
    return tables.read(FLAGGED_LINES, ["rejected"])


def _write_staged(tables: TableSet, validated: DataFrame) -> DataFrame:
    rejected_lines = _write_flagged(tables, validated)
    rejected_files = materialize(
        cleaning.get_rejected_files(rejected_lines), "rejected-files"
    )
    tables.replace(STAGED_LINES, cleaning.build_staging_rows(validated, rejected_files))
    return tables.read(STAGED_LINES)
