"""Repair incorrect years that a collector assigns around New Year.

Legacy devices send no year, so the collector adds its own. With clock skew around midnight,
December messages get the next year, or January messages the previous one. Each row is therefore
checked against an *anchor*: the month of the last preceding row in its file that needed no repair.

That rule is sequential, and a file may be far too long for one task, so it runs as a parallel
prefix scan. Whatever anchor a range of lines starts with, only the first line left unrepaired
matters: later lines no longer depend on the entry anchor. A range can therefore be summarized by
its *exits*: for each month in it, in order of first appearance, the final anchor if that month is
the first to need no repair. Blocks of lines are summarized this way, then blocks of blocks, until
one block spans the file, and the anchors are propagated back down. No group ever holds more than
one block's parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.times import to_utc
from logloom.sources.scratch import materialize

BLOCK_BITS = 9

# The range join is binned into cells of 64 lines, so each line is compared with only a few ranges.
_CELL_BITS = 6

# Months are counted from January of year 0, so December is 11 modulo 12.
_MONTH_INDEX_SQL = "year(local_ts) * 12 + month(local_ts) - 1"


def has_time() -> Column:
    return F.col("local_ts").isNotNull() & F.col("offset_minutes").isNotNull()


def repair_years(records: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Add ``repair``, the corrected local time ``fixed_ts`` and its UTC equivalent ``created_on``.

    ``repair`` is ``ahead`` for a row in the anchor's month of a later year, which takes the
    anchor's year; ``behind`` for a January row in the year of a December anchor, which moves
    forward a year; otherwise ``none``. Months are compared in local time, before conversion to UTC.
    A repaired timestamp is truncated to whole seconds, and is null if the date does not exist in
    the corrected year. Rows without a timestamp get nulls and never act as anchors.

    ``records`` is scanned up to three times, twice for its timestamps only. Message text is not
    shuffled as long as the repair ranges are small enough to broadcast.
    """
    repair = f"IF(anchor IS NULL, 'none', IF({_MONTH_INDEX_SQL} > anchor, 'ahead', 'behind'))"
    fixed_ts = f"""IF(anchor IS NULL, local_ts, try_make_timestamp_ntz(
        CAST(anchor DIV 12 AS INT) + IF({_MONTH_INDEX_SQL} > anchor, 0, 1), month(local_ts), day(local_ts),
        hour(local_ts), minute(local_ts), second(local_ts)))"""
    return (
        _with_repair_anchor(records, block_bits)
        .select(
            *records.columns,
            F.when(has_time(), F.expr(repair)).alias("repair"),
            F.when(has_time(), F.expr(fixed_ts)).alias("fixed_ts"),
        )
        .withColumn("created_on", to_utc(F.col("fixed_ts"), F.col("offset_minutes")))
    )


def _with_repair_anchor(records: DataFrame, bits: int) -> DataFrame:
    """Add ``anchor``, which is null unless the row needs repair."""
    months = records.filter(has_time()).selectExpr(
        "file_path", "line_no", f"{_MONTH_INDEX_SQL} AS month"
    )
    # Either repair requires two rows at least 11 months apart, which rules out nearly all files.
    candidate_files = materialize(
        months.groupBy("file_path")
        .agg(
            F.expr("max(month) - min(month) AS span"),
            F.expr("min(line_no) AS first_line"),
            F.expr("max(line_no) AS last_line"),
        )
        .filter("span >= 11"),
        "suspect-files",
    )
    first_line, last_line = candidate_files.selectExpr(
        "min(first_line)", "max(last_line)"
    ).first()
    if first_line is None:
        return records.selectExpr("*", "CAST(NULL AS INT) AS anchor")

    position = f"line_no - ({first_line})"
    lines = months.join(candidate_files, "file_path", "left_semi").withColumn(
        "position", F.expr(position)
    )
    levels_above = max((last_line - first_line).bit_length() - 1, 0) // bits
    blocks = _build_line_blocks(lines, bits)
    if levels_above:
        blocks = materialize(blocks, "line-blocks")
    runs = _propagate_anchors(_with_entry_anchor(blocks, levels_above, bits))
    repair_ranges = (
        runs.filter(_needs_repair_sql("exits[0].month", "anchor"))
        .selectExpr(
            "file_path AS repaired_file",
            "position AS first",
            f"nvl(next_position, (block + 1) << {bits}) - 1 AS last",
            "anchor",
        )
        .selectExpr(
            "*",
            f"explode(sequence(first >> {_CELL_BITS}, last >> {_CELL_BITS})) AS cell",
        )
    )
    in_range = f"""file_path = repaired_file AND ({position}) >> {_CELL_BITS} = cell
        AND {position} BETWEEN first AND last"""
    return records.join(
        materialize(repair_ranges, "repaired-stretches"), F.expr(in_range), "left"
    )


def _needs_repair_sql(month: str, anchor: str) -> str:
    is_ahead = f"{month} > {anchor} AND ({month} - {anchor}) % 12 = 0"
    is_behind = f"{anchor} % 12 = 11 AND {month} = {anchor} - 11"
    return f"({is_ahead} OR {is_behind}) IS TRUE"


def _exit_anchor_sql(part: str, entry_anchor: str) -> str:
    valid_exits = f"filter({part}.exits, exit -> NOT {_needs_repair_sql('exit.month', entry_anchor)})"
    return f"coalesce(get({valid_exits}, 0).anchor, {entry_anchor})"


def _group_into_blocks(parts: DataFrame, value_col: str, bits: int) -> DataFrame:
    """Group adjacent positions into blocks, which become the positions of the next level."""
    blocks = parts.groupBy("file_path", F.shiftright("position", bits).alias("block"))
    return blocks.agg(
        F.expr(f"sort_array(collect_list(struct(position, {value_col}))) AS parts")
    )


def _build_line_blocks(lines: DataFrame, bits: int) -> DataFrame:
    """Build blocks whose parts are runs of same-month lines, which all get the same repair."""
    return _group_into_blocks(lines, "month", bits).selectExpr(
        "file_path",
        "block",
        """transform(
            filter(parts, (line, i) -> i = 0 OR line.month != parts[i - 1].month),
            head -> struct(head.position, array(struct(head.month, head.month AS anchor)) AS exits)
        ) AS parts""",
    )


def _summarize_blocks(blocks: DataFrame) -> DataFrame:
    """Reduce each block to its exits, so that it becomes a part of the next level up.

    A month's exit is that of the first part it occurs in, propagated through all later parts. An
    anchor can only repair one class of months: a single calendar month, or December and January
    (equal modulo 11). At the latest, the first month of a different class is therefore left
    unrepaired, so later months need no exit.
    """
    all_exits = """flatten(transform(parts, (part, i) ->
        transform(part.exits, exit -> struct(exit.month, exit.anchor, i + 1 AS part_no))))"""
    is_other_class = "transform(months, month -> month % 12 % 11 != months[0] % 12 % 11) || array(TRUE)"
    first_exits = f"""transform(slice(months, 1, CAST(array_position({is_other_class}, TRUE) AS INT)),
        month -> element_at(ways, CAST(array_position(ways.month, month) AS INT)))"""
    final_anchor = f"""aggregate(slice(parts, way.part_no + 1, size(parts)), way.anchor,
        (anchor, part) -> {_exit_anchor_sql("part", "anchor")})"""
    return (
        blocks.selectExpr("*", f"{all_exits} AS ways")
        .selectExpr("*", "array_distinct(ways.month) AS months")
        .selectExpr(
            "file_path",
            "block AS position",
            f"transform({first_exits}, way -> struct(way.month, {final_anchor} AS anchor)) AS exits",
        )
    )


def _with_entry_anchor(blocks: DataFrame, levels_above: int, bits: int) -> DataFrame:
    """Add each block's entry anchor, which is null at the start of a file."""
    if levels_above == 0:
        return blocks.selectExpr("*", "CAST(NULL AS INT) AS anchor")
    parents = _with_entry_anchor(
        _group_into_blocks(_summarize_blocks(blocks), "exits", bits),
        levels_above - 1,
        bits,
    )
    anchors = _propagate_anchors(parents).selectExpr(
        "file_path", "position AS block", "anchor"
    )
    # An inner join might broadcast the blocks, limiting parallelism to the parent level's few tasks.
    return blocks.join(anchors, ["file_path", "block"], "left")


def _propagate_anchors(blocks: DataFrame) -> DataFrame:
    """Return one row per part, with its entry anchor and the start position of the next part."""
    anchors = f"""aggregate(parts, array(anchor),
        (so_far, part) -> so_far || array({_exit_anchor_sql("part", "element_at(so_far, -1)")}))"""
    return blocks.withColumn("anchors", F.expr(anchors)).selectExpr(
        "file_path",
        "block",
        """inline(transform(parts, (part, i) -> struct(
            part.position, get(parts, i + 1).position AS next_position, part.exits,
            anchors[i] AS anchor)))""",
    )
