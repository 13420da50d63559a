"""Parse syslog lines in the RFC 5424 and RFC 3164 formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.priority import MAX_PRIORITY

MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Repeated groups are possessive, or Java would overflow its stack on a line with many escapes.
_WORD = "[^ ]+"
_TAG = r"[^ \[\]:]+"
_UTC_OFFSET = r"(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))"
SD_ELEMENT = r"\[[^\]\\]*+(?:\\.[^\]\\]*+)*+\]"
_ISO_TIME = rf"\d{{4}}-\d\d-\d\dT{TIME_OF_DAY}(?:\.\d{{1,6}})?{_UTC_OFFSET}"
_RFC5424 = (
    rf"1 (?:-|{_ISO_TIME}) {_WORD} {_WORD} {_WORD} {_WORD} (?:-|(?:{SD_ELEMENT})++)"
)
_RFC3164 = rf"(?:{MONTHS}) [ \d]\d {TIME_OF_DAY} {_WORD} {_TAG}(?:\[{_TAG}\])?:"
_HEADER = rf"(?s)\A<\d{{1,3}}>(?:{_RFC5424}|{_RFC3164})(?= |\z)"

_SD_NAME = r'[^ ="\]]++'
_SD_PARAM = rf'{_SD_NAME}="[^"\\]*+(?:\\.[^"\\]*+)*+"'
_WELL_FORMED_ELEMENT = rf"(?s)\A\[{_SD_NAME}(?: {_SD_PARAM})*+\]\z"


def parse_messages(
    lines: DataFrame, assumed_year: int | None = None, assumed_offset_minutes: int = 0
) -> DataFrame:
    """Parse each ``line`` into header fields and message text. Supports streaming.

    The new columns are ``pri``, ``local_ts`` (the time as written), ``offset_minutes``, ``host``,
    ``app``, ``proc_id``, ``msg_id``, ``msg`` and ``payload_type``. A line in neither format, or
    with an invalid priority or date, never raises: it gets type ``unknown`` and nulls. RFC 3164
    has no year or time zone, so these are assumed. Without ``assumed_year`` the lines need their
    file's ``modified_on``, and the year is inferred from the month's most recent occurrence up to
    a week after that date.
    """
    if assumed_year is None and "modified_on" not in lines.columns:
        raise ValueError("Lines without their file's modified_on need an assumed year")
    fields = {
        "pri": "pri",
        "local_ts": "local_ts",
        "offset_minutes": f"IF(is_5424, written_offset, {int(assumed_offset_minutes)})",
        "host": "nullif(words[0], '-')",
        "app": "nullif(IF(is_5424, words[1], tag[0]), '-')",
        "proc_id": "nullif(IF(is_5424, words[2], get(tag, 1)), '-')",
        "msg_id": "nullif(get(words, 3), '-')",
        "msg": "substr(line, length(header) + 2)",
    }
    field_exprs = [
        f"IF(is_known, {expr}, NULL) AS {name}" for name, expr in fields.items()
    ]
    field_exprs += [
        "IF(is_known, IF(is_5424, 'rfc5424', 'rfc3164'), 'unknown') AS payload_type"
    ]
    # Without inline, Spark would copy the whole parser into every downstream filter on a field.
    return _parse_header(lines, assumed_year).select(
        *lines.columns, F.expr(f"inline(array(struct({', '.join(field_exprs)})))")
    )


def structured_data_params(lines: DataFrame) -> DataFrame:
    """Return one row per ``name="value"`` parameter in the structured data of RFC 5424 lines.

    The store has no column for structured data, so it must be extracted from the raw lines. A
    malformed element produces no rows but still counts towards ``element_no``.
    """
    key_cols = ["file_path", "line_no"]
    # The assumed year only applies to RFC 3164 lines, which have no structured data.
    headers = _parse_header(
        lines.filter(F.col("line").contains('="')), assumed_year=2000
    )
    structured_data = F.expr("IF(is_known AND is_5424, words[4], NULL)")
    elements = F.regexp_extract_all(structured_data, F.lit(f"(?s){SD_ELEMENT}"), 0)

    element = F.col("element")
    params = F.regexp_extract_all(element, F.lit(f"(?s) ({_SD_PARAM})"), 1)
    params = F.when(element.rlike(_WELL_FORMED_ELEMENT), params)
    sd_id = F.substr(F.substring_index(element, " ", 1), F.lit(2)).alias("sd_id")

    escaped_value = F.regexp_extract("param", r'(?s)="(.*)"\z', 1)
    return (
        headers.select(
            *key_cols, F.posexplode(elements).alias("element_index", "element")
        )
        .select(
            *key_cols,
            "element_index",
            sd_id,
            F.posexplode(params).alias("param_index", "param"),
        )
        .select(
            *key_cols,
            (F.col("element_index") + 1).alias("element_no"),
            (F.col("param_index") + 1).alias("param_no"),
            "sd_id",
            F.substring_index("param", "=", 1).alias("param_name"),
            F.regexp_replace(escaped_value, r'\\(["\\\]])', "$1").alias("param_value"),
        )
    )


def parse_quality(parsed: DataFrame) -> DataFrame:
    """Count each file's lines by format. A low ``usable_share`` suggests an unsupported format."""
    payload_type = F.col("payload_type")
    is_blank = F.btrim("line", F.lit(" \t")) == ""
    is_unknown = (payload_type == "unknown") & ~is_blank
    return parsed.groupBy("file_path").agg(
        F.count("*").alias("line_count"),
        F.count_if(payload_type == "rfc5424").alias("rfc5424_lines"),
        F.count_if(payload_type == "rfc3164").alias("rfc3164_lines"),
        F.count_if(is_blank).alias("blank_lines"),
        F.count_if(is_unknown).alias("unknown_lines"),
        F.count_if((payload_type == "rfc5424") & F.col("local_ts").isNull()).alias(
            "untimed_lines"
        ),
        F.min(F.when(is_unknown, F.col("line_no"))).alias("first_unknown_line"),
        (F.count("local_ts") / F.count("*")).alias("usable_share"),
    )


def month_number(abbreviation: Column) -> Column:
    """Map ``Jan`` through ``Dec`` to 1 through 12, and anything else to 0."""
    return F.find_in_set(abbreviation, F.lit(MONTHS.replace("|", ",")))


def _infer_year(month: Column) -> Column:
    """Infer the year from ``modified_on``, allowing a week for time zones and sender clock skew."""
    max_date = F.date_add(F.to_date("modified_on"), 7)
    return (F.year(max_date) - (month > F.month(max_date)).cast("int")).cast("string")


def _parse_header(lines: DataFrame, assumed_year: int | None) -> DataFrame:
    """Validate each line's header with a single regex, then extract its fields by position.

    ``words`` holds the fields after the timestamp, starting with the host.
    """
    rest = F.col("rest")
    month = month_number(rest.substr(1, 3))
    day = F.trim(rest.substr(5, 2))
    year = _infer_year(month) if assumed_year is None else F.lit(f"{assumed_year:04d}")
    iso_date = F.concat_ws("-", year, month, day)
    return (
        lines.withColumn("header", F.regexp_extract("line", _HEADER, 0))
        .selectExpr(
            "*",
            "CAST(nullif(substr(substring_index(header, '>', 1), 2), '') AS INT) AS pri",
            "substr(header, instr(header, '>') + 1) AS rest",
        )
        .selectExpr(
            "*",
            "startswith(rest, '1') AS is_5424",
            "substr(substring_index(rest, ' ', 2), 3) AS stamp",
        )
        .withColumn("rfc3164_date", iso_date)
        .selectExpr(
            "*",
            "split(substr(rest, IF(is_5424, length(stamp) + 4, 17)), ' ', 5) AS words",
            """TRY_CAST(CASE
                WHEN header = '' OR stamp = '-' THEN NULL
                WHEN NOT is_5424 THEN rfc3164_date || substr(rest, 7, 9)
                ELSE substr(stamp, 1, length(stamp) - IF(endswith(stamp, 'Z'), 1, 6))
            END AS TIMESTAMP_NTZ) AS local_ts""",
            """CASE
                WHEN NOT is_5424 OR stamp = '-' THEN NULL
                WHEN endswith(stamp, 'Z') THEN 0
                ELSE IF(substr(stamp, -6, 1) = '-', -1, 1)
                    * (CAST(substr(stamp, -5, 2) AS INT) * 60 + CAST(substr(stamp, -2) AS INT))
            END AS written_offset""",
        )
        .selectExpr(
            "*",
            r"IF(is_5424, NULL, split(btrim(get(words, 1), ']:'), '\\[')) AS tag",
            f"""header != '' AND pri <= {MAX_PRIORITY}
                AND (stamp = '-' OR local_ts >= TIMESTAMP_NTZ '0001-01-01') AS is_known""",
        )
    )
