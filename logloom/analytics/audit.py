"""Ingestion audits for data loss, duplicates, late arrivals and clock skew."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.files import FINGERPRINT_BYTES, fingerprint
from logloom.functions.text import ascii_lower
from logloom.functions.times import interval, seconds_between, timestamp, utc_day
from logloom.operators.counts import compute_daily_counts
from logloom.operators.dictionaries import with_name
from logloom.operators.graph import connected_components
from logloom.operators.joins import join_lookup
from logloom.operators.ordered import OrderedRows
from logloom.operators.quantiles import percentiles
from logloom.schemas import MESSAGES
from logloom.sources.scratch import materialize

# Deduplication key for messages: all columns except ingestion metadata.
CONTENT_COLUMNS = [
    column for column in MESSAGES.columns if column not in ("id", "id_file", "msg_date")
]

# Capture groups: folder, day, rollover number.
_ROLLOVER_PATH_PATTERN = r"(?s)\A(?:(.*)/)?syslog_(\d{4}_\d\d_\d\d)(?:\.(\d{1,9}))?\z"


def find_fingerprint_collisions(files: DataFrame) -> DataFrame:
    """Return the files an import skips as duplicates, and the number of bytes lost for each.

    ``files`` has ``file_path`` and ``content`` columns. The fingerprint covers only the first
    32 KiB, so a skipped file may be ``identical`` to the kept one, ``shorter``, ``longer`` or
    ``diverged``. ``lost_bytes`` counts the bytes after their common prefix. Each file is compared
    only with the kept one, in chunks, to parallelize the work across tasks.
    """
    fingerprints = files.withColumns(
        {"file_hash": fingerprint(), "size": F.length("content")}
    )
    fingerprints = materialize(
        fingerprints.select("file_path", "file_hash", "size"), "fingerprints"
    )
    kept_by_hash = fingerprints.groupBy("file_hash").agg(
        F.min(F.struct("file_path", "size")).alias("kept")
    )
    collisions = materialize(
        join_lookup(fingerprints, kept_by_hash, ["file_hash"])
        .filter("file_path != kept.file_path")
        .selectExpr(
            "file_path", "size", "kept.file_path AS kept_path", "kept.size AS kept_size"
        ),
        "collisions",
    )

    skipped_chunks = _split_into_chunks(files.join(collisions, "file_path"), "chunk")
    kept_files = files.selectExpr("file_path AS kept_path", "content")
    kept_chunks = _split_into_chunks(
        kept_files.join(collisions, "kept_path", "left_semi"), "kept_chunk"
    )
    mismatch_offset = F.col("start") + _common_prefix_length(
        F.col("chunk"), F.col("kept_chunk")
    )
    first_mismatch = F.min(
        F.when(F.col("chunk") != F.col("kept_chunk"), mismatch_offset)
    )
    return (
        skipped_chunks.join(kept_chunks, ["kept_path", "start"], "left")
        .groupBy(*collisions.columns)
        .agg(F.least(first_mismatch, "size", "kept_size").alias("shared"))
        .selectExpr(
            "file_path",
            "kept_path",
            """CASE WHEN shared = size AND shared = kept_size THEN 'identical'
                    WHEN shared = size THEN 'shorter'
                    WHEN shared = kept_size THEN 'longer'
                    ELSE 'diverged' END AS relation""",
            "CAST(size - shared AS BIGINT) AS lost_bytes",
        )
    )


def find_cross_file_duplicates(messages: DataFrame) -> DataFrame:
    """Return messages duplicated from an earlier file, with the first occurrence's file and id.

    Duplicates within the first file are treated as real events and are not reported.
    """
    candidates = materialize(_find_duplicate_candidates(messages), "repeated")
    first_occurrences = candidates.groupBy("content").agg(
        F.min(F.struct("id_file", "id")).alias("first")
    )
    return (
        join_lookup(candidates, first_occurrences, ["content"])
        .filter("id_file != first.id_file")
        .selectExpr(
            "id", "id_file", "first.id_file AS first_file", "first.id AS first_id"
        )
    )


def group_overlapping_files(messages: DataFrame) -> DataFrame:
    """Assign each file to a connected component of files that share messages.

    Files containing the same message are each linked to the first such file rather than pairwise.
    """
    edges = find_cross_file_duplicates(messages).selectExpr(
        "first_file AS a", "id_file AS b"
    )
    components = connected_components(edges.distinct()).withColumnRenamed(
        "node", "id_file"
    )
    return (
        messages.select("id_file")
        .distinct()
        .join(components, "id_file", "left")
        .selectExpr(
            "id_file",
            "nvl(group_id, id_file) AS group_id",
            "nvl(group_size, 1) AS group_size",
        )
    )


def find_missing_rollover_files(ledger: DataFrame) -> DataFrame:
    """Return missing rollover number ranges per folder and day, up to the highest one imported."""
    path_parts = (
        F.regexp_extract("file_path", _ROLLOVER_PATH_PATTERN, group)
        for group in (1, 2, 3)
    )
    imported = (
        ledger.filter(
            F.col("is_complete") & F.col("file_path").rlike(_ROLLOVER_PATH_PATTERN)
        )
        .select(*path_parts)
        .toDF("folder", "day_label", "suffix")
        .selectExpr("folder", "day_label", "CAST('0' || suffix AS INT) AS number")
        .distinct()
    )
    return (
        OrderedRows(
            materialize(imported, "rollovers"), ["folder", "day_label"], ["number"]
        )
        .with_neighbours(
            lambda w: {"first_missing": F.lag("number", default=-1).over(w) + 1}
        )
        .filter("first_missing < number")
        .selectExpr(
            "folder", "day_label", "first_missing", "number - 1 AS last_missing"
        )
    )


def compute_ingest_lag(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute exact daily percentiles of the seconds from event time to import completion."""
    completed = ledger.filter("is_complete AND completed_on IS NOT NULL")
    lag = seconds_between(F.col("created_on"), F.col("completed_on"))
    histogram = (
        messages.join(completed.selectExpr("id AS id_file", "completed_on"), "id_file")
        .groupBy("msg_date", lag.alias("value"))
        .agg(F.count("*").alias("frequency"))
    )
    return percentiles(
        materialize(histogram, "lags"),
        "msg_date",
        {"p50_seconds": 50, "p95_seconds": 95},
        F.sum("frequency").alias("msg_count"),
        F.max("value").alias("max_seconds"),
        F.expr("sum(IF(value > 86400, frequency, 0))").alias("over_one_day"),
    ).select(
        "msg_date",
        "msg_count",
        "p50_seconds",
        "p95_seconds",
        "max_seconds",
        "over_one_day",
    )


def detect_host_clock_lag(
    messages: DataFrame, hosts: DataFrame, tolerance: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Count, per host, messages timestamped over ``tolerance`` before their file's previous row."""
    event_time = F.col("created_on")
    prev_time = F.col("previous")
    backward_step = F.when(
        prev_time - event_time > interval(tolerance),
        seconds_between(event_time, prev_time),
    )
    host_stats = (
        OrderedRows(
            messages.select("id_file", "id", "id_host", event_time), ["id_file"], ["id"]
        )
        .with_neighbours(lambda w: {"previous": F.lag(event_time).over(w)})
        .groupBy("id_host")
        .agg(
            F.count("*").alias("total"),
            F.count(backward_step).alias("back"),
            F.max(backward_step).alias("step"),
        )
    )
    return (
        with_name(host_stats, "host", hosts)
        .groupBy("host")
        .agg(
            F.sum("total").alias("msg_count"),
            F.sum("back").alias("backward_count"),
            (F.sum("back") / F.sum("total")).alias("backward_share"),
            F.max("step").alias("max_step_seconds"),
        )
    )


def audit_year_repairs(repaired: DataFrame) -> DataFrame:
    """Count year repairs per affected file and flag suspect files with ``is_doubtful``.

    A file's first timestamp is always trusted. If it is wrong, the repair corrupts the valid rows
    after it, so a file is flagged when repaired rows outnumber unchanged ones.
    """
    repair = F.col("repair")
    return (
        repaired.groupBy("file_path")
        .agg(
            F.count(repair).alias("timed_rows"),
            F.count_if(repair == "ahead").alias("ahead_rows"),
            F.count_if(repair == "behind").alias("behind_rows"),
            F.min(F.when(repair != "none", F.col("line_no"))).alias(
                "first_repaired_line"
            ),
        )
        .filter("first_repaired_line IS NOT NULL")
        .withColumn(
            "is_doubtful", F.expr("2 * (ahead_rows + behind_rows) > timed_rows")
        )
    )


def find_future_dated_hosts(
    staged: DataFrame, ledger: DataFrame, now: datetime
) -> DataFrame:
    """Return hosts with staged messages dated after their file's registration date.

    Retention counts distinct days, so each of a host's ``future_days`` evicts one real day from the
    store regardless of message count. Use this to find hosts to fix or exclude before that happens.
    Files missing from the ledger also count towards retention and are compared against ``now``.
    """
    arrival_dates = ledger.groupBy("file_hash").agg(
        utc_day(F.max("inserted_on")).alias("arrived")
    )
    return (
        join_lookup(
            compute_daily_counts(staged, "file_hash", "host"),
            arrival_dates,
            ["file_hash"],
            "left",
        )
        .withColumn("arrived", F.coalesce("arrived", utc_day(timestamp(now))))
        .filter("msg_date > arrived")
        .groupBy("host")
        .agg(
            F.sum("msg_count").alias("msg_count"),
            F.count_distinct("msg_date").alias("future_days"),
            F.max(F.datediff("msg_date", "arrived")).alias("max_days_ahead"),
        )
    )


def find_host_aliases(counts: DataFrame, hosts: DataFrame) -> DataFrame:
    """Map likely hostname aliases to ``main_host``, the variant with the most messages.

    The store treats names that differ in case or domain as distinct, which splits a machine's
    history and lets it bypass exclusions. Domain stripping does not apply to IP addresses.
    """
    host = F.col("host")
    short_name = F.when(host.rlike(r"\A[\d.]+\z|:"), host).otherwise(
        F.substring_index(host, ".", 1)
    )
    totals = counts.groupBy("id_host").agg(F.sum("msg_count").alias("msg_count"))
    variants = (
        with_name(totals, "host", hosts, "right")
        .groupBy("host", ascii_lower(short_name).alias("machine"))
        .agg(F.zeroifnull(F.sum("msg_count")).alias("msg_count"))
    )
    main_host = F.min(F.struct(-F.col("msg_count"), host))["host"].alias("main_host")
    joined = join_lookup(
        variants, variants.groupBy("machine").agg(main_host), ["machine"]
    )
    return joined.filter("host != main_host").select("host", "main_host", "msg_count")


def _find_duplicate_candidates(messages: DataFrame) -> DataFrame:
    """Return a superset of the rows duplicated across files, found by shuffling only hashes."""
    hashed = messages.withColumn("digest", F.xxhash64(*CONTENT_COLUMNS))
    shared_digests = (
        hashed.groupBy("digest")
        .agg((F.min("id_file") != F.max("id_file")).alias("is_shared"))
        .filter("is_shared")
    )
    candidates = hashed.join(
        materialize(shared_digests, "shared-digests"), "digest", "left_semi"
    )
    return candidates.select(
        "id", "id_file", F.struct(*CONTENT_COLUMNS).alias("content")
    )


def _split_into_chunks(files: DataFrame, output_col: str) -> DataFrame:
    def build_chunk(offset: Column) -> Column:
        chunk_bytes = F.substring("content", offset + 1, FINGERPRINT_BYTES)
        return F.struct(offset.alias("start"), chunk_bytes.alias(output_col))

    offsets = F.sequence(F.lit(0), F.length("content"), F.lit(FINGERPRINT_BYTES))
    return files.select("*", F.inline(F.transform(offsets, build_chunk))).drop(
        "content"
    )


def _common_prefix_length(a: Column, b: Column) -> Column:
    """Return the common prefix length in bytes of two unequal chunks, using binary search."""

    def extend_prefix(length: Column, step: Column) -> Column:
        is_match = F.substring(a, length + 1, step) == F.substring(b, length + 1, step)
        return F.when(is_match, length + step).otherwise(length)

    steps = [1 << bit for bit in reversed(range(FINGERPRINT_BYTES.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), extend_prefix)
