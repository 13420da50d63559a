"""A lenient fallback parser for lines that match neither standard syslog format.

Daemons vary: many omit the priority when writing files, use an ISO timestamp in the BSD format,
add extra whitespace, add a year, or omit the timestamp. The import stays strict so that guessed
values are never stored; this parser shows what such lines contain and which collectors emit them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.priority import is_valid_priority
from logloom.operators.ordered import OrderedRows
from logloom.operators.parsing import (
    TIME_OF_DAY,
    MONTHS,
    SD_ELEMENT,
    month_number,
    parse_messages,
)
from logloom.sources.scratch import materialize

HEADER_FIELDS = ("pri", "local_ts", "offset_minutes", "host", "app", "proc_id")

_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:[.,]\d++)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_ISO_TIMESTAMP_PATTERN = (
    rf"\d{{4}}[-/]\d\d[-/]\d\d[T ]{_TIME_PATTERN}(?: ?{_TIMEZONE_PATTERN})?"
)
_BSD_TIMESTAMP_PATTERN = (
    rf"(?:\d{{4}} )?(?:{MONTHS}) ++\d\d? (?:\d{{4}} )?{_TIME_PATTERN}(?: \d{{4}})?"
)
_EPOCH_TIMESTAMP_PATTERN = r"\d{10}(?:\d{3}|\.\d++)?"

# After a version number, any token is accepted as the timestamp.
_PREFIX_GROUPS = ("priority", "version", "stamp", "sender", "rest")
_PREFIX_PATTERN = (
    r"(?s)\A[\x00\x{FEFF}\s]*+(?:<(\d{1,9})>(?:(\d\d?)[ \t]++)?)?[ \t]*+"
    rf"({_ISO_TIMESTAMP_PATTERN}|{_BSD_TIMESTAMP_PATTERN}|{_EPOCH_TIMESTAMP_PATTERN}|(?<=\d[ \t])\S++):?[ \t]++(\S++)[ \t]*+(.*)"
)
# Each body pattern has three capture groups: app, process id and message text.
_VERSIONED_BODY_PATTERN = (
    rf"(?s)\A(\S*+)\s*+(\S*+)\s*+\S*+\s*+(?:(?:-|(?:{SD_ELEMENT})++)(?: |\z))?(.*)"
)
_TAGGED_BODY_PATTERN = r"(?s)\A(?:([^\s\[\]:]++)(?:\[([^\]]*+)\]:?|:)(?: |\z))?(.*)"
_PLAIN_BODY_PATTERN = r"(?s)\A(\S*+)() ?(.*)"


def recover_dialects(lines: DataFrame, assumed_year: int) -> DataFrame:
    """Return one row of recovered fields per non-blank line that `parse_messages` can't parse.

    ``dialect`` is ``loose_rfc5424`` (has a version and fields, but is malformed); ``iso_time``,
    ``bsd_time`` or ``epoch_time`` (a timestamp, a host and a tag); ``continuation`` (an indented
    line such as a stack frame, which inherits the header of the preceding standard line,
    ``continues_line``); or ``bare_text``. Missing or invalid values are null.
    """
    unparsed = parse_messages(lines, assumed_year).filter("payload_type = 'unknown'")
    unparsed = materialize(
        unparsed.select("file_path", "line_no", "line"), "stray-lines"
    )
    unparsed = (
        _with_preceding_header(unparsed, lines, assumed_year)
        .filter(F.col("line").rlike(r"[^ \t]"))
        .withColumns(
            {
                name: _extract_group("line", _PREFIX_PATTERN, n)
                for n, name in enumerate(_PREFIX_GROUPS, 1)
            }
        )
        .withColumn("dialect", _detect_dialect())
    )

    pri = F.col("priority").cast("int")
    parsed_header = {
        "pri": F.when(is_valid_priority(pri), pri),
        "local_ts": _parse_local_time(assumed_year),
        "offset_minutes": _parse_offset_minutes(),
        "host": F.nullif("sender", F.lit("-")),
        "app": F.nullif(_extract_body_group(1), F.lit("-")),
        "proc_id": F.nullif(_extract_body_group(2), F.lit("-")),
    }
    inherited_header = F.when(F.col("dialect") == "continuation", F.col("above"))
    whole_line = F.when(F.col("stamp").isNull(), F.btrim("line", F.lit(" \t\0")))
    return unparsed.select(
        "file_path",
        "line_no",
        "dialect",
        inherited_header["line_no"].alias("continues_line"),
        *(
            F.coalesce(inherited_header[field], parsed_header[field]).alias(field)
            for field in HEADER_FIELDS
        ),
        F.coalesce(whole_line, _extract_body_group(3), F.lit("")).alias("msg"),
    )


def _with_preceding_header(
    unparsed: DataFrame, lines: DataFrame, assumed_year: int
) -> DataFrame:
    """Add ``above``, the header of the line preceding each run of consecutive unparsed lines."""
    partition_cols = ["file_path"]
    order_cols = ["line_no"]
    prev_line_no = F.col("line_no") - 1
    with_run_starts = OrderedRows(unparsed, partition_cols, order_cols).with_neighbours(
        lambda window: {"start": F.nullif(prev_line_no, F.lag("line_no").over(window))}
    )
    runs = OrderedRows(
        materialize(with_run_starts, "stray-runs"), partition_cols, order_cols
    )

    header_keys = runs.rows.selectExpr("file_path", "start AS line_no")
    headers = parse_messages(
        lines.join(header_keys, partition_cols + order_cols, "left_semi"), assumed_year
    ).select(
        "file_path",
        F.col("line_no").alias("line_above"),
        F.struct("line_no", *HEADER_FIELDS).alias("above"),
    )
    unparsed = runs.with_last_known("line_above", F.col("start"))
    return unparsed.join(headers, ["file_path", "line_above"], "left")


def _detect_dialect() -> Column:
    raw_ts = F.col("stamp")
    return (
        F.when(raw_ts.rlike(rf"\A{_EPOCH_TIMESTAMP_PATTERN}\z"), "epoch_time")
        .when(F.col("version").isNotNull(), "loose_rfc5424")
        .when(raw_ts.rlike(MONTHS), "bsd_time")
        .when(raw_ts.contains(":"), "iso_time")
        .when(
            F.col("line").rlike(r"\A[ \t]") & F.col("above").isNotNull(), "continuation"
        )
        .otherwise("bare_text")
    )


def _extract_group(column: str, pattern: str, group_index: int = 1) -> Column:
    return F.nullif(F.regexp_extract(column, pattern, group_index), F.lit(""))


def _extract_body_group(group_index: int) -> Column:
    return (
        F.when(
            F.col("version").isNull(),
            _extract_group("rest", _TAGGED_BODY_PATTERN, group_index),
        )
        .when(
            F.col("dialect") == "epoch_time",
            _extract_group("rest", _PLAIN_BODY_PATTERN, group_index),
        )
        .otherwise(_extract_group("rest", _VERSIONED_BODY_PATTERN, group_index))
    )


def _parse_local_time(assumed_year: int) -> Column:
    time_of_day = F.translate(
        _extract_group("stamp", rf"[T ]({TIME_OF_DAY}(?:[.,]\d{{1,6}})?)"), ",", "."
    )
    iso_date = F.translate(
        _extract_group("stamp", r"\A(?!0000)(\d{4}[-/]\d\d[-/]\d\d)"), "/", "-"
    )
    bsd_date = F.concat_ws(
        "-",
        F.coalesce(
            _extract_group("stamp", r"(?:\A| )([12]\d{3})(?: |\z)"),
            F.lit(f"{assumed_year:04d}"),
        ),
        month_number(_extract_group("stamp", f"({MONTHS})")),
        _extract_group("stamp", r"[a-z] ++(\d++)"),
    )
    date = F.when(F.col("dialect") == "bsd_time", bsd_date).otherwise(iso_date)
    calendar_ts = F.concat(date, F.lit(" "), time_of_day).try_cast("timestamp_ntz")
    # The first ten digits are seconds, whether followed by a fraction or three millisecond digits.
    seconds_expr = (
        "(left(stamp, 10) || '.' || substr(replace(stamp, '.'), 11, 6))::DECIMAL(18, 6)"
    )
    epoch_ts = F.expr(
        f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 SECOND * {seconds_expr}"
    )
    return F.when(F.col("dialect") == "epoch_time", epoch_ts).otherwise(calendar_ts)


def _parse_offset_minutes() -> Column:
    offset_pattern = rf"{_TIME_PATTERN} ?([+-])(\d\d):?([0-5]\d)?\z"
    sign, hours, minutes = (
        _extract_group("stamp", offset_pattern, n) for n in (1, 2, 3)
    )
    abs_offset = hours.cast("int") * 60 + F.zeroifnull(minutes.cast("int"))
    is_utc = F.col("stamp").endswith("Z") | (F.col("dialect") == "epoch_time")
    return F.when(is_utc, 0).when(
        abs_offset <= 14 * 60, F.when(sign == "-", -abs_offset).otherwise(abs_offset)
    )
