"""Filter, validate and normalize decoded records for storage."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.priority import facility_name, is_valid_priority, severity_name
from logloom.functions.text import equals_any, to_int32
from logloom.operators.years import has_time, repair_years
from logloom.schemas import MAX_LENGTHS

# Errors that reject only the affected row. Any other error rejects the whole file.
ROW_LEVEL_ERRORS = ("no_timestamp", "bad_date")


def is_excluded(names: Collection[str]) -> Column:
    """Check whether ``host`` or a non-empty ``app`` is in ``names``, ignoring ASCII case."""
    return equals_any(F.col("host"), names) | equals_any(
        F.col("app"), filter(None, names)
    )


def exclude_hosts_apps(records: DataFrame, names: Collection[str]) -> DataFrame:
    """Drop records whose host or app is in ``names``. The same list applies to both columns."""
    return records.filter(~is_excluded(names))


def require_timestamp(records: DataFrame) -> DataFrame:
    """Keep only records that have a timestamp."""
    return records.filter(has_time())


def normalize(records: DataFrame) -> DataFrame:
    """Add ``facility`` and ``severity`` names, and ``pid`` and ``msg_id`` as integers or null."""
    return records.withColumns(
        {
            "facility": facility_name(F.col("pri")),
            "severity": severity_name(F.col("pri")),
            "pid": to_int32(F.col("proc_id")),
            "msg_id": to_int32(F.col("msg_id")),
        }
    )


def field_validation_error() -> Column:
    """Return the first validation error in a record's own fields, or null if they are valid."""
    error = (
        F.when(~has_time(), "no_timestamp")
        .when(~is_valid_priority(F.col("pri")), "bad_priority")
        .when(F.col("host").isNull(), "no_host")
        .when(F.col("msg").isNull(), "no_msg")
    )
    for column in ("host", "app", "payload_type", "msg"):
        error = error.when(is_too_long(column), f"{column}_too_long")
    return error


def is_too_long(column: str) -> Column:
    """Check whether a value exceeds the column's maximum length.

    Code points are only counted for the rare values whose byte length exceeds the limit.
    """
    limit = MAX_LENGTHS[column]
    return (F.octet_length(column) > limit) & (F.length(column) > limit)


def validate_records(records: DataFrame, excluded: Collection[str]) -> DataFrame:
    """Drop excluded records, repair years, and add the ``reason`` and ``rejects_file`` columns.

    Exclusion runs first because a dropped row must not anchor a year repair or reject its file.
    A precomputed ``fault`` column is used in place of `field_validation_error` if present, so
    downstream steps don't have to read the text columns.
    """
    error = F.col("fault") if "fault" in records.columns else field_validation_error()
    reason = F.when(has_time() & F.col("fixed_ts").isNull(), "bad_date").otherwise(
        error
    )
    return (
        repair_years(exclude_hosts_apps(records, excluded))
        .withColumn("reason", reason)
        .withColumn(
            "rejects_file",
            F.coalesce(~F.col("reason").isin(*ROW_LEVEL_ERRORS), F.lit(False)),
        )
    )


def get_flagged_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that need review, with ``flag`` set to ``rejected`` or ``repaired``."""
    flagged_df = validated_df.filter("reason IS NOT NULL OR repair != 'none'")
    return flagged_df.selectExpr(
        "IF(reason IS NULL, 'repaired', 'rejected') AS flag", "*"
    )


def get_rejected_files(validated_df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each file that contains a record with a file-level error."""
    return validated_df.filter("rejects_file").select("file_path").distinct()


def build_staging_rows(validated_df: DataFrame, rejected_files: DataFrame) -> DataFrame:
    """Normalize the valid records for storage, excluding all rows from ``rejected_files``."""
    return normalize(
        validated_df.filter("reason IS NULL").join(
            rejected_files, "file_path", "left_anti"
        )
    )
