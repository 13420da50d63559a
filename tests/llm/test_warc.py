"""Tests for WARC bundles: round trip, file format, and random access."""

from __future__ import annotations

import base64
import hashlib
import io
import random
import struct
from datetime import datetime

import pyarrow as pa
import pytest
import zstandard

from logloom.llm.seekable_zstd import FrameReader
from logloom.llm.warc import (
    BundleFormat,
    fetch_records,
    read_bundles,
    read_index,
    write_bundles,
)
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    with_duplicate_and_null_ids,
    with_conflicting_columns,
)

SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2024, 1, 1, 12)

# Synthetic pages; one payload and one URL mimic WARC record syntax.
PAYLOADS = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    random_text(random.Random(0), 100_000),
    *(
        "<p>copy</p>" if n % 3 else random_text(random.Random(n), 90)
        for n in range(150)
    ),
]
URLS = {0: None, 1: "", 2: "http://example.com/a b\r\nWARC-Type: é"}
PAGES = [
    (n, URLS.get(n, f"http://example.com/{n}"), html) for n, html in enumerate(PAYLOADS)
]


def expected_records(pages, min_revisit_bytes=0):
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("revisit", first_id) if first_id != page_id else ("response", None)
        )
        type_and_ref = (
            type_and_ref if len(payload) >= min_revisit_bytes else ("response", None)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *type_and_ref


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc")
    pages_df = with_duplicate_and_null_ids(
        make_df(spark, SCHEMA, PAGES[::-1]), "page_id"
    )
    bundle_format = BundleFormat(frame_bytes=3000, bundle_bytes=8000)
    write_bundles(
        with_conflicting_columns(pages_df, "payload", "original"),
        output_dir,
        NOON,
        bundle_format,
    )
    return output_dir


def test_round_trip_preserves_all_pages(spark, folder):
    records = {row.page_id: row for row in read_bundles(spark, str(folder)).collect()}
    assert_same_rows([row[:5] for row in records.values()], expected_records(PAGES))
    for page_id, _, html in PAGES:
        original_id = (
            page_id
            if records[page_id].refers_to is None
            else records[page_id].refers_to
        )
        assert records[original_id].payload == (html or "").encode()
    expected_urls = [
        "urn:page:0",
        "urn:page:1",
        "http://example.com/a%20b%0D%0AWARC-Type:%20%C3%A9",
    ]
    assert [records[n].url for n in range(3)] == expected_urls


def test_bundles_are_valid_zstandard_with_seek_table(folder):
    bundles = [path.read_bytes() for path in folder.glob("*.warc.zst")]
    record_count = 0
    for data in bundles:
        reader = zstandard.ZstdDecompressor().stream_reader(
            io.BytesIO(data), 4096, True
        )
        decompressed, frames = reader.readall(), list(
            FrameReader(pa.BufferReader(data))
        )
        assert decompressed == b"".join(frames) and all(
            f.startswith(b"WARC/1.1\r\n") for f in frames
        )
        assert struct.unpack("<IBI", data[-9:]) == (len(frames), 0, 0x8F92EAB1)
        record_count += decompressed.count(b"\r\nWARC-Record-ID: <urn:uuid:")
    assert len(bundles) > 1 and record_count == len(PAGES)
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pa.BufferReader(bundles[0][:-5]))


@pytest.mark.parametrize("key", ["page_id", "record_id"])
def test_fetches_records_by_id(spark, folder, key):
    keys_df = (
        read_index(spark, str(folder)).filter("page_id IN (8, 13, 15)").select(key)
    )
    fetched_df = fetch_records(keys_df, str(folder)).select(
        "page_id", "refers_to", "payload"
    )
    expected = [
        (8, None, PAYLOADS[8].encode()),
        (13, None, PAYLOADS[13].encode()),
        (15, 11, None),
    ]
    assert_same_rows(fetched_df, expected)


@pytest.mark.parametrize("pages", [[], [(n, "u", "x" * (4 + n % 2)) for n in range(4)]])
def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path, pages):
    write_bundles(
        make_df(spark, SCHEMA, pages), tmp_path, NOON, BundleFormat(min_revisit_bytes=5)
    )
    records = [row[:5] for row in read_bundles(spark, str(tmp_path)).collect()]
    assert_same_rows(records, expected_records(pages, 5))
