"""Tests for exporting messages as log files. The messages are synthetic."""

from __future__ import annotations

import itertools
import re
from datetime import date

import pytest

from logloom import LogFolder, Store
from logloom.plans.exporting import export_messages, read_export
from logloom.queries import upkeep
from logloom.queries.presets import NAMED_MESSAGES_SQL
from logloom.schemas import MESSAGES, NAMES
from logloom.sources import filesystem
from logloom.sources.store import Snapshot
from tests import model
from tests.helpers import (
    assert_same_rows,
    make_df,
    make_messages_df,
    get_physical_plan,
    connect_duckdb,
    write_files,
)


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plans of the scratch tables written during the test."""
    write_parquet = filesystem.write_parquet
    captured_plans = []

    def write_parquet_spy(rows, *args, **kwargs):
        captured_plans.append(get_physical_plan(rows))
        write_parquet(rows, *args, **kwargs)

    monkeypatch.setattr(filesystem, "write_parquet", write_parquet_spy)
    return captured_plans


def make_snapshot(spark, folder, rows, **names):
    """Build a snapshot of ``rows``. Lookup tables cover the default ids unless overridden."""
    defaults = {
        "host": [(0, "h")],
        "app": [],
        "facility": [(0, "mail")],
        "severity": [(6, "info")],
    }
    for kind, entries in (
        defaults | {"payload_type": [(0, "rfc3164")]} | names
    ).items():
        lookup_df = make_df(spark, "id bigint, name string", entries)
        lookup_df.write.parquet(f"{folder}/syslog_{kind}.parquet")
    make_messages_df(spark, rows).write.parquet(f"{folder}/{MESSAGES.name}.parquet")
    return Snapshot(spark, str(folder))


def test_exports_one_line_per_message_in_timestamp_order(spark, data_dir):
    cursor = connect_duckdb(data_dir).execute(f"""
        WITH {NAMED_MESSAGES_SQL}
        SELECT created_on, facility, severity, msg, host, app, pid::VARCHAR, msg_id::VARCHAR
        FROM named WHERE host || payload_type IS NOT NULL
         AND facility IN {tuple(model.FACILITIES)} AND severity IN {tuple(model.SEVERITIES)}
        ORDER BY created_on, id""")
    expected = []
    for day, rows in itertools.groupby(cursor.fetchall(), lambda row: row[0].date()):
        for position, (timestamp, facility, severity, text, *fields) in enumerate(
            rows, 1
        ):
            priority = 8 * model.FACILITIES.index(facility) + model.SEVERITIES.index(
                severity
            )
            header_fields = " ".join(
                re.sub("[ \r\n]", "_", field or "-") for field in fields
            )
            header = f"<{priority}>1 {timestamp.isoformat(timespec='microseconds')}Z {header_fields} - "
            expected.append((day, position, header + re.sub("[\r\n]", " ", text)))
    assert_same_rows(
        upkeep.export_messages(spark, data_dir).drop("file_name"), expected
    )


def test_files_roll_over_without_gaps_and_rejects_are_reported(
    spark, tmp_path, small_slices
):
    texts = [f"{n} " + "é" * (900 if n % 50 == 7 else n % 40) for n in range(200)]
    names = [("host", 0, "a b"), ("facility", 0, "mail"), ("severity", 6, "info")]
    rows = [*({"msg": text} for text in texts), {"id_severity": 9}, {"id_host": 9}]
    store = Store(spark, tmp_path / "store")
    store.append(
        NAMES, make_df(spark, NAMES.schema, [*names, ("payload_type", 0, "rfc3164")])
    )
    store.copy_in(MESSAGES, make_messages_df(spark, rows))

    folder = LogFolder(spark, write_files(tmp_path / "export", {}))
    rejected_df = export_messages(store, folder, rollover_bytes=500)
    assert_same_rows(rejected_df, [(200, "unknown_severity"), (201, "unknown_host")])
    files = {path.suffix: path.read_bytes() for path in (tmp_path / "export").iterdir()}
    assert set(files) == {"", *(f".{number}" for number in range(1, len(files)))}
    assert all(
        len(content) <= 500 or content.count(b"\n") == 1 for content in files.values()
    )

    lines = [row.line for row in sorted(read_export(folder).collect())]
    assert lines[1] == "<22>1 2024-01-01T00:00:01.000000Z a_b - - - - 1 é"
    assert [line.split(" ", 7)[7] for line in lines] == texts
    with pytest.raises(FileExistsError):
        export_messages(store, folder)


def test_read_export_numbers_lines_across_files_without_materializing_or_joining(
    spark, tmp_path
):
    files = {
        "syslog_2024_01_01": b"a\n\na\n",
        "syslog_2024_01_01.1": b"",
        "syslog_2024_01_01.2": b"b\r\nc",
        "syslog_2024_01_01.10": b"d\n",
        "syslog_2024_01_02": b"e\n",
        "_SUCCESS": b"",
    }
    lines_df = read_export(LogFolder(spark, write_files(tmp_path / "export", files)))
    expected = [
        (date(2024, 1, 1), 1, "syslog_2024_01_01", "a"),
        (date(2024, 1, 1), 2, "syslog_2024_01_01", ""),
        (date(2024, 1, 1), 3, "syslog_2024_01_01", "a"),
        (date(2024, 1, 1), 4, "syslog_2024_01_01.2", "b"),
        (date(2024, 1, 1), 5, "syslog_2024_01_01.2", "c"),
        (date(2024, 1, 1), 6, "syslog_2024_01_01.10", "d"),
        (date(2024, 1, 2), 1, "syslog_2024_01_02", "e"),
    ]
    assert_same_rows(lines_df, expected)
    assert not re.search("Join|ReadSchema: [^\n]*line:", get_physical_plan(lines_df))


@pytest.mark.parametrize("is_sliced", [False, True])
def test_files_split_by_line_start_offset_with_duplicate_ids_and_nulls(
    spark, tmp_path, request, is_sliced
):
    if is_sliced:
        request.getfixturevalue("small_slices")
    texts = [None, "", "x" * 1100, "x" * 30, "x" * 30, "y" * 30, "x" * 200]
    rows = [
        {"at": n % 4, "id": n % 10 or None, "msg": texts[n % 7]} for n in range(100)
    ]
    null_timestamp_row = {"created_on": None}
    snapshot = make_snapshot(spark, tmp_path, [*rows, null_timestamp_row])
    folder = LogFolder(spark, write_files(tmp_path / "export", {}))
    assert export_messages(snapshot, folder, rollover_bytes=500).isEmpty()

    lines, chunks = [], {}
    for row in rows:
        text = "" if row["msg"] is None else f" {row['msg']}\n"
        line = f"<22>1 2024-01-01T00:00:0{row['at']}.000000Z h - - - -{text}"
        lines.append(((row["at"], row["id"] or 0), line))
    for sort_key, line in sorted(lines):
        end_offset = sum(
            len(other) for other_key, other in lines if other_key <= sort_key
        )
        bucket = (end_offset - len(line)) // 495
        chunks.setdefault((bucket, end_offset - bucket * 495 > 500), []).append(line)
    expected = {
        f".{n}" if n else "": "".join(chunks[key])
        for n, key in enumerate(sorted(chunks))
    }
    assert {
        path.suffix: path.read_text() for path in (tmp_path / "export").iterdir()
    } == expected


def test_empty_store_exports_no_files(spark, tmp_path):
    folder = LogFolder(spark, write_files(tmp_path / "export", {}))
    assert export_messages(Store(spark, tmp_path / "store"), folder).isEmpty()
    assert read_export(folder).isEmpty()


def test_materialized_lines_are_scanned_once(spark, tmp_path, monkeypatch, plans):
    snapshot = make_snapshot(spark, tmp_path, [{}, {}])
    folder = LogFolder(spark, write_files(tmp_path / "export", {}))
    monkeypatch.setattr(
        folder, "write_files", lambda files: plans.append(get_physical_plan(files))
    )
    export_messages(snapshot, folder)
    assert len(re.findall(r"FileScan parquet \[[^\]]*\bline#", "".join(plans))) == 1
    assert "SortMergeJoin" not in "".join(plans)


def test_rejects_are_counted_without_a_separate_count_action(
    spark, tmp_path, monkeypatch, caplog
):
    snapshot = make_snapshot(spark, tmp_path, [{}, {"id_host": 9}, {"id_host": None}])
    folder = LogFolder(spark, write_files(tmp_path / "export", {}))
    monkeypatch.setattr(folder, "write_files", lambda files: None)
    monkeypatch.setattr(
        type(snapshot.messages), "count", lambda rows: pytest.fail("a counting pass")
    )
    with caplog.at_level("INFO", "logloom"):
        export_messages(snapshot, folder)
    assert "2 messages were left out" in caplog.text


def test_lookup_names_are_sanitized_before_joining_to_messages(spark, tmp_path, plans):
    names = [(0, "a b\r\nc"), (1, ""), (2, None), (3, "one"), (3, "other")]
    rows = [{"id_host": n} for n in range(4)] + [
        {"id_app": n, "pid": -n} for n in range(3)
    ]
    rows += [{"id_facility": 1}, {"id_severity": 1}, {"id_payload_type": 2}]
    codes = {
        "facility": [(0, "mail"), (1, "Mail")],
        "severity": [(6, "info"), (1, None)],
    }
    snapshot = make_snapshot(
        spark, tmp_path, rows, host=names, app=names, payload_type=names, **codes
    )
    rejected_df = export_messages(
        snapshot, LogFolder(spark, write_files(tmp_path / "export", {}))
    )

    unknown_kind_by_id = {2: "host", 7: "facility", 8: "severity", 9: "payload_type"}
    assert_same_rows(
        rejected_df, [(n, f"unknown_{kind}") for n, kind in unknown_kind_by_id.items()]
    )
    lines = (tmp_path / "export" / "syslog_2024_01_01").read_text().splitlines()
    assert [line.split(" ")[2:5] for line in lines] == [
        ["a_b__c", "-", "-"],
        ["-", "-", "-"],
        ["one", "-", "-"],
        ["other", "-", "-"],
        ["a_b__c", "a_b__c", "0"],
        ["a_b__c", "-", "-1"],
        ["a_b__c", "-", "-2"],
    ]
    post_join_plan = plans[0].partition("Join")[0]
    assert not re.search("translate|array_position", post_join_plan)
