"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, deduplicating payloads.

A bundle folder contains a Parquet table ``index``, which maps each record's identifiers to its
bundle, frame and offset within the frame. Each task attempt writes to new file names and Spark
commits only one attempt's index rows, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import string
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.documents import map_rows, deduplicate_by_key, hint_shuffle_hash
from logloom.llm.seekable_zstd import FrameReader, FrameWriter
from logloom.operators.joins import join_lookup
from logloom.sources.filesystem import (
    create_file,
    open_file,
    qualify,
    require_empty,
    resolve,
    escape_globs,
)
from logloom.sources.scratch import materialize, scratch_scope

INDEX_SCHEMA = (
    "record_id string, page_id bigint, bundle string, frame int, offset bigint"
)
RECORD_SCHEMA = """page_id bigint, payload_bytes bigint, payload_digest string, record_type string,
    refers_to bigint, record_id string, url string, payload binary"""

# Defined by the WARC standard.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class BundleFormat:
    """Size, compression and deduplication settings for bundles.

    Attributes:
        frame_bytes: Approximate uncompressed frame size, which is the cost of fetching one record.
        bundle_bytes: The compressed size at which a bundle is closed.
        level: The Zstandard compression level.
        min_revisit_bytes: Payloads smaller than this are not deduplicated.
    """

    frame_bytes: int = 256 * 1024
    bundle_bytes: int = 256 * 1024 * 1024
    level: int = 3
    min_revisit_bytes: int = 0


def write_bundles(
    pages: DataFrame,
    folder: str,
    capture_time: datetime,
    layout: BundleFormat = BundleFormat(),
) -> None:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new or empty folder.

    Among pages with identical payloads, the one with the lowest id is written as a ``response`` and
    the rest as ``revisit`` records that refer to it. ``capture_time`` is in UTC.

    A null ``html`` is treated as empty, and an oversized one is stored unsplit in a larger frame.
    A missing URL becomes ``urn:page:<id>``; spaces, control characters and non-ASCII characters in
    URLs are percent-encoded. If several rows share an id, the greatest row is written. Rows with a
    null id and any extra columns are ignored. Empty input produces an empty index.
    """
    folder = require_empty(pages.sparkSession, folder)
    payload_expr = "CAST(coalesce(html, '') AS binary) AS payload"
    pages = deduplicate_by_key(
        pages.selectExpr("page_id", "url", payload_expr), "page_id"
    )
    write_fn = partial(
        _write_partition,
        folder=folder,
        date=f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
        layout=layout,
    )
    with scratch_scope():
        # Join on the page id, not the digest, so heavily duplicated payloads don't cause skew.
        revisits = hint_shuffle_hash(_find_revisits(pages, layout.min_revisit_bytes))
        records = pages.join(revisits, "page_id", "left")
        map_rows(records, write_fn, INDEX_SCHEMA, "payload").write.parquet(
            f"{folder}/index"
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(escape_globs(f"{folder}/index"))


def read_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records in a folder as `RECORD_SCHEMA` rows, using each bundle's seek table.

    The length and digest describe the full payload, and for responses they are verified against
    the stored bytes. A revisit has a null ``payload``; ``refers_to`` is the page that stores it.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bundles = read_index(spark, folder).select("bundle").distinct()
    scan_fn = partial(_scan_bundles, folder=qualify(spark, folder))
    return map_rows(
        bundles.repartition(num_partitions), scan_fn, RECORD_SCHEMA, "payload"
    )


def fetch_records(keys_df: DataFrame, folder: str) -> DataFrame:
    """Fetch `RECORD_SCHEMA` rows by ``record_id`` or ``page_id``, reading only their frames."""
    spark = keys_df.sparkSession
    join_key = "record_id" if "record_id" in keys_df.columns else "page_id"
    locations = read_index(spark, folder).join(keys_df, join_key, "left_semi")
    locations = locations.repartition("bundle").sortWithinPartitions("bundle", "frame")
    fetch_fn = partial(_fetch_partition, folder=qualify(spark, folder))
    return map_rows(locations, fetch_fn, RECORD_SCHEMA, "payload")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each ``page_id`` with a duplicate payload to its ``original``, the lowest-id page."""
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    eligible = pages.filter(F.octet_length("payload") >= min_bytes).select(
        "page_id", "url", digest
    )
    digests = materialize(eligible, "payload-digests")
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    duplicates = join_lookup(digests.drop("url"), originals, ["digest"])
    return duplicates.filter("page_id != original.page_id").select(
        "page_id", "original"
    )


def _write_partition(
    pages: Iterator[dict], folder: str, date: str, layout: BundleFormat
) -> Iterator[dict]:
    for first_page in pages:
        bundle = f"bundle-{uuid.uuid4().hex}.warc.zst"
        with create_file(*resolve(f"{folder}/{bundle}")) as file:
            writer = FrameWriter(file, layout.frame_bytes, layout.level)
            for page in itertools.chain([first_page], pages):
                ids = {
                    "record_id": _make_record_id(page, date),
                    "page_id": page["page_id"],
                }
                frame, offset = writer.add(_format_record(page, ids["record_id"], date))
                yield ids | {"bundle": bundle, "frame": frame, "offset": offset}
                if file.tell() >= layout.bundle_bytes:
                    break
            writer.finish()


def _scan_bundles(bundles: Iterable[dict], folder: str) -> Iterator[dict]:
    for row in bundles:
        with open_file(f"{folder}/{row['bundle']}") as file:
            for frame in FrameReader(file):
                offset = 0
                while offset < len(frame):
                    record, offset = _parse_record(frame, offset)
                    yield record


def _fetch_partition(places: Iterable[dict], folder: str) -> Iterator[dict]:
    for bundle, bundle_rows in itertools.groupby(places, itemgetter("bundle")):
        with open_file(f"{folder}/{bundle}") as file:
            reader = FrameReader(file)
            for frame_index, frame_rows in itertools.groupby(
                bundle_rows, itemgetter("frame")
            ):
                frame = reader[frame_index]
                yield from (
                    _parse_record(frame, row["offset"])[0] for row in frame_rows
                )


def _format_record(page: dict, record_id: str, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    return _format_header("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _parse_record(frame: bytes, offset: int) -> tuple[dict, int]:
    """Parse the record at ``offset`` in a frame and return it with the next record's offset."""
    warc_headers, block_start = _parse_header(frame, offset)
    http_headers, payload_start = _parse_header(frame, block_start)
    end = block_start + int(warc_headers["Content-Length"])
    is_revisit = warc_headers["WARC-Type"] == "revisit"
    record = {
        "page_id": int(warc_headers["WARC-Page-ID"]),
        "payload_bytes": (
            int(http_headers["Content-Length"]) if is_revisit else end - payload_start
        ),
        "payload_digest": warc_headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": warc_headers["WARC-Type"],
        "refers_to": (
            int(warc_headers["WARC-Refers-To-Page-ID"]) if is_revisit else None
        ),
        "record_id": warc_headers["WARC-Record-ID"],
        "url": warc_headers["WARC-Target-URI"],
        "payload": None if is_revisit else frame[payload_start:end],
    }
    if (
        not is_revisit
        and _payload_digest(record["payload"]) != record["payload_digest"]
    ):
        raise ValueError(
            f"The payload of {record['record_id']} doesn't match its digest"
        )
    return record, end + len(_BLANK_LINE)


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header(frame: bytes, offset: int) -> tuple[dict[str, str], int]:
    end = frame.index(_BLANK_LINE, offset)
    lines = frame[offset:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _make_record_id(page: dict, date: str) -> str:
    capture_key = f"{_target_uri(page)} {date} {page['page_id']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or f"urn:page:{page['page_id']}", safe=string.punctuation)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
