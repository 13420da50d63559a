"""Export stored messages as size-rotated RFC 5424 files for other tools or stores."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from logloom.functions.priority import FACILITIES, SEVERITIES, severity_code
from logloom.operators.dictionaries import with_name
from logloom.operators.ordered import SLICE, OrderedRows
from logloom.session import overridden
from logloom.sources.filesystem import require_empty
from logloom.sources.log_folder import LogFolder
from logloom.sources.scratch import (
    materialize,
    materialize_in,
    scratch_folder,
    scratch_scope,
)
from logloom.sources.store import StarSchema

log = logging.getLogger(__name__)

ROLLOVER_BYTES = 10_000_000


def export_messages(
    star: StarSchema, folder: LogFolder, rollover_bytes: int = ROLLOVER_BYTES
) -> DataFrame:
    """Export messages to an empty folder as ``syslog_YYYY_MM_DD``, ``syslog_YYYY_MM_DD.1``, etc.

    Lines are sorted by timestamp and id within each UTC day. A file exceeds ``rollover_bytes``
    only if it contains a single line. Returns the ``id`` and ``reason`` of each message rejected
    because a required name could not be resolved.
    """
    require_empty(star.spark, folder.location)
    report_folder = scratch_folder(star.spark, "left-out")
    enriched = star.messages
    for kind, dictionary in star.dictionaries.items():
        enriched = with_name(
            enriched,
            kind,
            dictionary.withColumn("name", _to_syslog_field(kind)),
            "left",
        )

    observation = Observation()
    metrics = F.expr("count_if(reason IS NULL) AS kept"), F.expr(
        "count(reason) AS left_out"
    )
    with scratch_scope():
        lines = enriched.select(
            "msg_date", "created_on", "id", _rejection_reason(), _format_line()
        )
        lines = lines.withColumn("size", F.octet_length("line").cast("bigint"))
        lines = materialize(lines.observe(observation, *metrics), "export-lines")
        valid_lines = lines.filter("reason IS NULL").drop("reason")
        folder.write_files(
            _build_export_files(valid_lines, observation.get["kept"], rollover_bytes)
        )
        rejected = lines.filter("reason IS NOT NULL").select("id", "reason")
        rejected = materialize_in(report_folder, rejected)
    log.info("%d messages were left out of the export", observation.get["left_out"])
    return rejected


def read_export(folder: LogFolder) -> DataFrame:
    """Read each exported ``line`` with its ``msg_date``, ``position`` in the day and ``file_name``.

    Lines are read lazily, so the files must remain in place while the result is in use.
    """
    day_window = Window.partitionBy("msg_date")
    files = materialize(
        folder.list_files()
        .filter("size_bytes > 0")
        .selectExpr(
            "file_path",
            "size_bytes",
            "date(replace(substr(split_part(file_path, '.', 1), 8), '_', '-')) AS msg_date",
            "int('0' || split_part(file_path, '.', 2)) AS number",
        )
        .withColumn(
            "is_last", F.count("*").over(day_window.orderBy(F.desc("number"))) == 1
        ),
        "exported-files",
    )
    # Skip each day's last file, since no offset depends on its line count.
    line_counts = (
        folder.read_lines(files.filter("NOT is_last")).groupBy("file_path").count()
    )
    line_count = F.zeroifnull("count")
    offset = (F.sum(line_count).over(day_window.orderBy("number")) - line_count).alias(
        "offset"
    )
    file_offsets = files.join(line_counts, "file_path", "left").select(
        "file_path", "size_bytes", "msg_date", offset
    )
    return folder.read_lines(materialize(file_offsets, "exported-starts")).selectExpr(
        "msg_date", "offset + line_no AS position", "file_path AS file_name", "line"
    )


def _build_export_files(
    lines: DataFrame, line_count: int, rollover_bytes: int
) -> DataFrame:
    """Build each ``file_path`` and its ``content``, spreading a day's files across tasks.

    File boundaries are computed from line sizes alone, so the text is shuffled only once. Each
    line is joined only to the boundaries in its own slice, however many files its day has.
    """
    ordered = OrderedRows(
        lines, ["msg_date"], ["created_on", "id"], row_count=line_count
    )
    # Sizes compress so well that AQE would coalesce them into partitions too large to sort.
    with overridden(
        lines.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        boundaries = materialize(
            _compute_file_boundaries(ordered, rollover_bytes), "export-pieces"
        )
    day_window = Window.partitionBy("msg_date")
    # Spark builds a much smaller hash table for integer join keys than for a date.
    join_keys = {"day": F.unix_date("msg_date"), SLICE: F.col(SLICE).cast("int")}
    file_ranges = boundaries.withColumns(join_keys).select(
        *join_keys,
        "since",
        F.lead("since").over(day_window.orderBy("piece", "since")).alias("until"),
        (F.dense_rank().over(day_window.orderBy("piece")) - 1).alias("number"),
    )
    line_start = _byte_position_key("size")
    return (
        ordered.sliced()
        .withColumns(join_keys)
        .join(file_ranges, list(join_keys))
        .filter(
            (line_start >= F.col("since"))
            & (F.col("until").isNull() | (line_start < F.col("until")))
        )
        # Repartition first: map-side aggregation would buffer lines without shrinking the shuffle.
        .repartition("msg_date", "number")
        .groupBy("msg_date", "number")
        .agg(
            F.sort_array(F.collect_list(F.struct("created_on", "id", "line"))).alias(
                "lines"
            )
        )
        .selectExpr(
            """concat_ws('.', 'syslog_' || replace(string(msg_date), '-', '_'),
                string(nullif(number, 0))) AS file_path""",
            "binary(array_join(lines.line, '')) AS content",
        )
    )


def _compute_file_boundaries(lines: OrderedRows, rollover_bytes: int) -> DataFrame:
    """Compute the starting `_byte_position_key` (``since``) of each file (``piece``) per slice.

    Each day is split into fixed-size byte ranges, and a file contains the lines that start in one
    range. Ranges are slightly smaller than the limit; a last line that still overflows it is
    written to its own file.
    """
    range_bytes = max(rollover_bytes * 99 // 100, 1)
    return (
        lines.with_running_sum("stop", F.col("size"), keep_slice=True)
        .selectExpr(
            "*",
            f"(stop - size) DIV {range_bytes} AS stretch",
            f"stop - stretch * {range_bytes} AS filled",
            f"2 * stretch + int(filled > {rollover_bytes}) AS piece",
        )
        .withColumn("previous", F.lag("piece").over(lines.window))
        .filter("previous IS DISTINCT FROM piece")
        .select("msg_date", SLICE, "piece", _byte_position_key("filled").alias("since"))
    )


def _byte_position_key(bytes_before_end: str) -> Column:
    """Return a sort key for a byte position in a day, measured back from the end of the line.

    Lines with the same timestamp and id share an end position, so the longest sorts first.
    """
    return F.struct("created_on", "id", (-F.col(bytes_before_end)).alias("offset"))


def _to_syslog_field(kind: str) -> Column:
    """Convert a dictionary's ``name`` to a priority code or a single token, or null if unknown.

    Applying this before the join evaluates it once per name instead of once per message.
    """
    name = F.col("name")
    if kind == "facility":
        return _facility_code(name)
    if kind == "severity":
        return severity_code(name)
    return F.when(name == "", "-").otherwise(F.translate(name, " \r\n", "___"))


def _rejection_reason() -> Column:
    return (
        F.when(F.col("facility").isNull(), "unknown_facility")
        .when(F.col("severity").isNull(), "unknown_severity")
        .when(F.col("host").isNull(), "unknown_host")
        .when(F.col("payload_type").isNull(), "unknown_payload_type")
        .alias("reason")
    )


def _format_line() -> Column:
    def format_field(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit("-"))

    priority = F.col("facility") * len(SEVERITIES) + F.col("severity")
    # Avoid date formatting functions, which interpret the timestamp in the session time zone.
    timestamp = F.expr(
        """replace(split_part(string(created_on), '.', 1), ' ', 'T') || '.'
        || rpad(split_part(string(created_on), '.', 2), 6, '0') || 'Z'"""
    )
    prefix = F.concat(F.lit("<"), priority.cast("string"), F.lit(">1"))
    header_fields = map(format_field, ("host", "app", "pid", "msg_id"))
    body = F.concat(F.regexp_replace("msg", "[\r\n]", " "), F.lit("\n"))
    return F.concat_ws(" ", prefix, timestamp, *header_fields, F.lit("-"), body).alias(
        "line"
    )


def _facility_code(name: Column) -> Column:
    return F.nullif(F.array_position(F.lit(list(FACILITIES)), name), F.lit(0)) - 1
