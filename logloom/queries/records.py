"""Jobs that parse raw log lines and clean decoded records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.analytics import audit
from logloom.functions.priority import FACILITIES, SEVERITIES
from logloom.functions.times import day_label, to_utc, utc_day
from logloom.operators import cleaning, parsing, views, years
from logloom.operators.dialects import recover_dialects
from logloom.plans import publishing, staging
from logloom.queries.presets import (
    IS_EXCLUDED_SQL,
    SETTINGS,
    create_scratch_store,
    with_hex_hash,
)
from logloom.schemas import FOREIGN_LINES, LOG_LINES, LOG_RECORDS, RESENT_RECORDS
from logloom.sources.store import Snapshot


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw log line into typed columns."""
    lines = Snapshot(spark, data_dir).read(LOG_LINES)
    return parsing.parse_messages(lines, SETTINGS.assumed_year).drop("line")


PARSED_LINES_SQL = r"""matched AS (
    SELECT *,
        regexp_extract(line,
            '(?s)^<(\d{1,3})>1 (-|(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(Z|[+-]\d\d:[0-5]\d)) ([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) '
            || '(-|(?:\[(?:[^\]\\]|\\.)*\])+)(?: (.*))?$',
            ['pri', 'stamp', 'time', 'zone', 'host', 'app', 'proc', 'kind', 'sd', 'msg']) AS new,
        regexp_extract(line,
            '(?s)^<(\d{1,3})>([A-Z][a-z][a-z] [ \d]\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d) ([^ ]+) '
            || '([^ \[\]:]+)(?:\[([^ \[\]:]+)\])?:(?: (.*))?$',
            ['pri', 'time', 'host', 'app', 'proc', 'msg']) AS old
    FROM log_lines),
typed AS (
    SELECT *,
        try_cast(new.time AS TIMESTAMP) AS new_ts,
        try_strptime('2024 ' || old.time, '%Y %b %d %H:%M:%S') AS old_ts,
        if(new.zone = 'Z', 0, try_cast(new.zone[1:3] AS INT) * 60
            + try_cast(new.zone[1] || new.zone[5:6] AS INT)) AS east,
        coalesce(try_cast(new.pri AS INT) <= 191
            AND (new.stamp = '-' OR year(new_ts) > 0 AND abs(east) <= 840), false) AS is_new,
        coalesce(try_cast(old.pri AS INT) <= 191 AND old_ts IS NOT NULL, false) AS is_old
    FROM matched),
parsed AS (
    SELECT file_path, line_no,
        (CASE WHEN is_new THEN new.pri WHEN is_old THEN old.pri END)::INT AS pri,
        CASE WHEN is_new THEN new_ts WHEN is_old THEN old_ts END AS local_ts,
        CASE WHEN is_new THEN east WHEN is_old THEN 0 END AS offset_minutes,
        nullif(CASE WHEN is_new THEN new.host WHEN is_old THEN old.host END, '-') AS host,
        nullif(CASE WHEN is_new THEN new.app WHEN is_old THEN old.app END, '-') AS app,
        nullif(CASE WHEN is_new THEN new.proc WHEN is_old THEN nullif(old.proc, '') END, '-')
            AS proc_id,
        nullif(CASE WHEN is_new THEN new.kind END, '-') AS msg_id,
        CASE WHEN is_new THEN concat(new.msg) WHEN is_old THEN concat(old.msg) END AS msg,
        CASE WHEN is_new THEN 'rfc5424' WHEN is_old THEN 'rfc3164' ELSE 'unknown' END
            AS payload_type,
        CASE WHEN is_new THEN new.sd END AS sd,
        line
    FROM typed)"""

PARSE_MESSAGES_SQL = f"WITH {PARSED_LINES_SQL} SELECT * EXCLUDE (sd, line) FROM parsed"


def parse_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parsed and unparsed lines in each file."""
    lines = Snapshot(spark, data_dir).read(LOG_LINES)
    return parsing.parse_quality(parsing.parse_messages(lines, SETTINGS.assumed_year))


PARSE_QUALITY_SQL = rf"""
WITH {PARSED_LINES_SQL}
SELECT file_path, count(*) AS line_count,
       count(*) FILTER (kind = 'rfc5424') AS rfc5424_lines,
       count(*) FILTER (kind = 'rfc3164') AS rfc3164_lines,
       count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind = 'unknown') AS unknown_lines,
       count(*) FILTER (kind = 'rfc5424' AND local_ts IS NULL) AS untimed_lines,
       min(line_no) FILTER (kind = 'unknown') AS first_unknown_line,
       count(local_ts) / count(*) AS usable_share
FROM (SELECT *, if(regexp_full_match(line, '[ \t]*'), 'blank', payload_type) AS kind FROM parsed)
GROUP BY file_path
"""


def structured_data_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode RFC 5424 structured data into one row per parameter."""
    return parsing.structured_data_params(Snapshot(spark, data_dir).read(LOG_LINES))


STRUCTURED_DATA_PARAMS_SQL = rf"""
WITH {PARSED_LINES_SQL},
elements AS (
    SELECT file_path, line_no, unnest(found) AS element, generate_subscripts(found, 1) AS element_no
    FROM (SELECT *, regexp_extract_all(sd, '(?s)\[(?:[^\]\\]|\\.)*\]') AS found FROM parsed)),
params AS (
    SELECT *, unnest(found) AS param, generate_subscripts(found, 1) AS param_no
    FROM (SELECT *, regexp_extract_all(element, '(?s) ([^ ="\]]+="(?:[^"\\]|\\.)*")', 1) AS found
          FROM elements
          WHERE regexp_full_match(element, '(?s)\[[^ ="\]]+( [^ ="\]]+="([^"\\]|\\.)*")*\]')))
SELECT file_path, line_no, element_no::INT AS element_no, param_no::INT AS param_no,
       split_part(element, ' ', 1)[2:] AS sd_id, split_part(param, '=', 1) AS param_name,
       regexp_replace(param[length(param_name) + 3:-2], '\\(["\\\]])', '\1', 'g') AS param_value
FROM params
"""


def parse_other_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract timestamp, host and text from lines that match neither RFC 5424 nor RFC 3164."""
    return recover_dialects(
        Snapshot(spark, data_dir).read(LOG_LINES), SETTINGS.assumed_year
    )


def parse_foreign_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `parse_other_dialects`, but for the feed from daemons with custom log formats."""
    return recover_dialects(
        Snapshot(spark, data_dir).read(FOREIGN_LINES), SETTINGS.assumed_year
    )


def exclude_hosts_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out decoded records from excluded hosts and apps."""
    records = Snapshot(spark, data_dir).read(LOG_RECORDS)
    filtered = cleaning.exclude_hosts_apps(records, SETTINGS.excluded)
    return filtered.select("file_path", "line_no", "host", "app", "msg")


EXCLUDE_HOSTS_APPS_SQL = f"""
SELECT file_path, line_no, host, app, msg FROM log_records WHERE NOT {IS_EXCLUDED_SQL}
"""


def require_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded records that have both a timestamp and a UTC offset."""
    records = Snapshot(spark, data_dir).read(LOG_RECORDS)
    return cleaning.require_timestamp(records).drop("file_hash")


REQUIRE_TIMESTAMP_SQL = """
SELECT * EXCLUDE (file_hash) FROM log_records
WHERE local_ts IS NOT NULL AND offset_minutes IS NOT NULL
"""


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize decoded records to their stored form: names, integer ids, UTC time and date."""
    records = cleaning.normalize(Snapshot(spark, data_dir).read(LOG_RECORDS))
    return (
        records.withColumn(
            "created_on", to_utc(F.col("local_ts"), F.col("offset_minutes"))
        )
        .select(
            "file_path",
            "line_no",
            "facility",
            "severity",
            "pid",
            "msg_id",
            "created_on",
        )
        .withColumns({"msg_date": utc_day(), "day_label": day_label(utc_day())})
    )


def _int32_sql(text: str) -> str:
    return rf"try_cast(regexp_extract({text}, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT)"


PRIORITY_NAMES_SQL = f"""
    if(pri BETWEEN 0 AND 191, {list(FACILITIES)}[pri // 8 + 1], NULL) AS facility,
    if(pri BETWEEN 0 AND 191, {list(SEVERITIES)}[pri % 8 + 1], NULL) AS severity"""

NORMALIZE_RECORDS_SQL = f"""
SELECT file_path, line_no, {PRIORITY_NAMES_SQL},
       {_int32_sql("proc_id")} AS pid, {_int32_sql("msg_id")} AS msg_id,
       local_ts - to_minutes(offset_minutes) AS created_on, created_on::DATE AS msg_date,
       strftime(created_on, '%Y%m%d') AS day_label
FROM log_records
"""


def repair_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct timestamps to which a collector assigned the wrong year around New Year."""
    timestamped = cleaning.require_timestamp(
        Snapshot(spark, data_dir).read(LOG_RECORDS)
    )
    repaired = years.repair_years(timestamped)
    return repaired.select("file_path", "line_no", "repair", "fixed_ts", "created_on")


def _repair_years_sql(source: str, predicate: str) -> str:
    """Build recursive CTEs that scan each file in order, carrying the anchor timestamp forward."""
    return f"""timed AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS step
    FROM {source} WHERE local_ts IS NOT NULL AND offset_minutes IS NOT NULL AND {predicate}),
walk(file_path, step, repair, anchor) AS (
    SELECT file_path, step, 'none', local_ts FROM timed WHERE step = 1
    UNION ALL
    SELECT t.file_path, t.step,
           CASE WHEN month(local_ts) = month(anchor) AND year(local_ts) > year(anchor) THEN 'ahead'
                WHEN month(anchor) = 12 AND month(local_ts) = 1 AND year(local_ts) = year(anchor)
                THEN 'behind' ELSE 'none' END AS verdict,
           if(verdict = 'none', local_ts, anchor)
    FROM walk w JOIN timed t ON t.file_path = w.file_path AND t.step = w.step + 1),
repaired AS (
    SELECT *,
           if(repair = 'none', local_ts, try_cast((year(anchor) + (repair = 'behind')::INT)
               || strftime(local_ts, '-%m-%d %H:%M:%S') AS TIMESTAMP)) AS fixed_ts,
           fixed_ts - to_minutes(offset_minutes) AS created_on
    FROM timed JOIN walk USING (file_path, step))"""


REPAIR_YEARS_SQL = f"""
WITH RECURSIVE {_repair_years_sql("log_records", "true")}
SELECT file_path, line_no, repair, fixed_ts, created_on FROM repaired
"""


def doubtful_year_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize year repairs per file, flagging those likely caused by a misdated first line."""
    records = Snapshot(spark, data_dir).read(LOG_RECORDS)
    filtered = cleaning.exclude_hosts_apps(records, SETTINGS.excluded)
    return audit.audit_year_repairs(years.repair_years(filtered))


DOUBTFUL_YEAR_REPAIRS_SQL = f"""
WITH RECURSIVE {_repair_years_sql("log_records", f"NOT {IS_EXCLUDED_SQL}")}
SELECT file_path, count(*) AS timed_rows, count(*) FILTER (repair = 'ahead') AS ahead_rows,
       count(*) FILTER (repair = 'behind') AS behind_rows,
       min(line_no) FILTER (repair != 'none') AS first_repaired_line,
       count(*) FILTER (repair != 'none') > count(*) FILTER (repair = 'none') AS is_doubtful
FROM repaired GROUP BY file_path HAVING ahead_rows + behind_rows > 0
"""


def daily_counts_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per UTC day, host and app directly from the raw log lines."""
    return staging.count_lines(Snapshot(spark, data_dir).read(LOG_LINES), SETTINGS)


DAILY_COUNTS_FROM_LINES_SQL = f"""
WITH RECURSIVE {PARSED_LINES_SQL}, {_repair_years_sql("parsed", f"NOT {IS_EXCLUDED_SQL}")}
SELECT created_on::DATE AS msg_date, host, app, count(*) AS msg_count
FROM repaired WHERE created_on IS NOT NULL GROUP BY ALL
"""


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid decoded records and read them back with their rejection reasons."""
    records = Snapshot(spark, data_dir).read(LOG_RECORDS)
    rejected = staging.quarantine_records(
        records, create_scratch_store(spark), SETTINGS.excluded
    )
    return rejected.select("file_path", "line_no", "reason", "rejects_file")


ASSESSED_RECORDS_SQL = f"""{_repair_years_sql("log_records", f"NOT {IS_EXCLUDED_SQL}")},
assessed AS (
    SELECT *,
           CASE WHEN local_ts IS NULL OR offset_minutes IS NULL THEN 'no_timestamp'
                WHEN created_on IS NULL THEN 'bad_date'
                WHEN pri IS NULL OR pri NOT BETWEEN 0 AND 191 THEN 'bad_priority'
                WHEN host IS NULL THEN 'no_host'
                WHEN msg IS NULL THEN 'no_msg'
                WHEN length(host) > 255 THEN 'host_too_long'
                WHEN length(app) > 255 THEN 'app_too_long'
                WHEN length(payload_type) > 16 THEN 'payload_type_too_long'
                WHEN length(msg) > 8096 THEN 'msg_too_long' END AS reason,
           reason NOT IN ('no_timestamp', 'bad_date') AS rejects_file
    FROM log_records
    LEFT JOIN (SELECT file_path, line_no, created_on FROM repaired) USING (file_path, line_no)
    WHERE NOT {IS_EXCLUDED_SQL})"""

VALIDATE_ROWS_SQL = f"""
WITH RECURSIVE {ASSESSED_RECORDS_SQL}
SELECT file_path, line_no, reason, rejects_file FROM assessed WHERE reason IS NOT NULL
"""


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert decoded records to validated staging rows."""
    records = Snapshot(spark, data_dir).read(LOG_RECORDS)
    return with_hex_hash(
        staging.stage_records(records, create_scratch_store(spark), SETTINGS.excluded)
    )


CLEAN_RECORDS_SQL = f"""
WITH RECURSIVE {ASSESSED_RECORDS_SQL}
SELECT file_path, line_no, lower(hex(file_hash)) AS file_hash, {PRIORITY_NAMES_SQL}, created_on,
       host, payload_type, app, {_int32_sql("proc_id")} AS pid,
       {_int32_sql("msg_id")} AS msg_id, msg
FROM assessed
WHERE reason IS NULL AND file_path NOT IN (SELECT file_path FROM assessed WHERE rejects_file)
"""


def import_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the decoded records, publish them to a new store and read its messages back."""
    return _import_into_new_store(Snapshot(spark, data_dir).read(LOG_RECORDS))


IMPORT_RECORDS_SQL = f"""
WITH staged AS (
    FROM ({CLEAN_RECORDS_SQL}) QUALIFY file_path = min(file_path) OVER (PARTITION BY file_hash))
SELECT file_path, created_on, facility, severity, host, app, pid, msg_id, msg, payload_type
FROM staged QUALIFY dense_rank() OVER (ORDER BY created_on::DATE DESC) <= 90
"""


def import_resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `import_records`, but including files that were resent under different paths.

    Valid files are deduplicated by file hash, keeping the one whose path sorts first.
    """
    snapshot = Snapshot(spark, data_dir)
    return _import_into_new_store(
        snapshot.read(LOG_RECORDS).union(snapshot.read(RESENT_RECORDS))
    )


def _import_into_new_store(records: DataFrame) -> DataFrame:
    store = create_scratch_store(records.sparkSession)
    staged = staging.stage_records(
        records, create_scratch_store(store.spark), SETTINGS.excluded
    )
    publishing.load_staging(store, staged)
    publishing.complete_import(store, SETTINGS.days_to_keep)
    return views.messages_with_source(store)
