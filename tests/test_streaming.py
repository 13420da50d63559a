"""Tests for streaming jobs under restarts, failures and micro-batch replays."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from logloom import ImportSettings, LogFolder, Store, watch_directory
from logloom.operators.views import volume_view
from logloom.schemas import LEDGER, LOG_LINES, STAGING
from logloom.sources.releases import TableSet
from logloom.streaming import monitors, routing, watcher
from tests import model
from tests.helpers import (
    START,
    assert_same_rows,
    dictionary,
    make_df,
    line,
    make_messages_df,
    write_files,
)


def delete_last_commit(checkpoint: Path) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    """Feed batches to a streaming query, restarting it per batch and replaying the first batch."""

    def run_batches(batches, start_query) -> None:
        input_dir = str(tmp_path / "inbox")
        checkpoint = tmp_path / "checkpoint"
        for batch_index, batch_df in enumerate(batches):
            batch_df.write.mode("append").parquet(input_dir)
            stream_df = spark.readStream.schema(batch_df.schema).parquet(input_dir)
            start_query(stream_df, str(checkpoint)).awaitTermination()
            if batch_index == 0:
                delete_last_commit(checkpoint)

    return run_batches


def test_watcher_loads_files_exactly_once_across_failures(spark, tmp_path, monkeypatch):
    log_dir = tmp_path / "my logs"
    checkpoint = tmp_path / "checkpoint"
    monkeypatch.setattr(watcher, "COMPACT_EVERY", 2)
    head = line("2024-01-03", host="twin") * 1000
    write_files(
        log_dir,
        {
            "_a b/syslog_1": line("2024-01-01"),
            "syslog_bad": head + line("2024-01-03", "-"),
        },
    )

    def start_watcher(interval=None):
        settings = ImportSettings(days_to_keep=1)
        return watch_directory(
            spark, log_dir, tmp_path / "store", str(checkpoint), settings, interval
        )

    query = start_watcher(timedelta(milliseconds=100))
    while not query.lastProgress:
        query.awaitTermination(1)
    query.stop()
    write_files(log_dir, {"syslog_copy": line("2024-01-01"), "syslog_twin": head})
    write_files(log_dir, {".snap/syslog_2": line("2024-01-02")})

    def fail_publish(store):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "publish", fail_publish)
        start_watcher().awaitTermination()
    start_watcher().awaitTermination()
    delete_last_commit(checkpoint)
    start_watcher().awaitTermination()

    store = Store(spark, tmp_path / "store")
    expected = [
        (date(2024, 1, 1), "gw1", "vpn", 1, 0),
        (date(2024, 1, 2), "gw1", "vpn", 1, 1),
    ]
    assert_same_rows(volume_view(store), expected)
    assert_same_rows(
        store.ledger.select("file_path"), [("_a b/syslog_1",), (".snap/syslog_2",)]
    )
    assert len(store.ledger.inputFiles()) == 1


def test_announces_each_file_once_regardless_of_mtime(spark, tmp_path):
    log_dir = tmp_path / "logs"
    tables = TableSet(spark, tmp_path / "announced")
    folder = LogFolder(
        spark,
        write_files(log_dir, {"syslog_1": b"abc", "syslog_0": b"", "other": b"x"}),
    )
    watcher.announce_files(
        folder, tables, str(tmp_path / "checkpoint")
    ).awaitTermination()
    write_files(
        log_dir,
        {"syslog_1": b"changed", "_a [b]/SYSLOG_50%": b"abc", "syslog_2.gz": b"x"},
    )
    os.utime(log_dir / "_a [b]" / "SYSLOG_50%", (0, 0))
    watcher.announce_files(
        folder, tables, str(tmp_path / "checkpoint")
    ).awaitTermination()

    size_and_hash = 3, bytes.fromhex(model.fingerprint(b"abc"))
    expected = [("syslog_1", *size_and_hash), ("_a [b]/SYSLOG_50%", *size_and_hash)]
    assert_same_rows(tables.read(watcher.ANNOUNCED_FILES), expected)


def test_watcher_processes_backlog_in_batches_of_configured_size(spark, tmp_path):
    files = {f"syslog_{day}": line(f"2024-01-0{day}") for day in (1, 2, 3)}
    folder = LogFolder(spark, write_files(tmp_path / "logs", files))
    store = Store(spark, tmp_path / "store")
    checkpoint = str(tmp_path / "checkpoint")
    watcher.watch(
        folder, store, checkpoint, ImportSettings(), None, 2
    ).awaitTermination()
    assert (store.release, store.messages.count()) == (2, 3)


def test_routes_lines_exactly_once_and_preserves_raw_text(spark, tmp_path, feed):
    routes = {
        "unparsed": "junk",
        "excluded": "<30>1 - NAS a - - -",
        "untimed": "<30>1 - - a - - -",
        "invalid": "<30>1 2024-01-01T00:00:00Z - a - - -",
        "accepted": "<30>1 2024-01-01T00:00:00Z gw1 a - - -",
    }
    batches = [
        make_df(spark, LOG_LINES.schema, [(f, 1, text) for text in routes.values()])
        for f in "ab"
    ]
    out_dir = str(tmp_path / "routed")
    settings = ImportSettings(excluded=["nas"], assumed_year=2024)
    feed(
        batches,
        lambda df, checkpoint: routing.route_lines(df, out_dir, checkpoint, settings),
    )
    assert_same_rows(
        spark.read.parquet(out_dir).select("route", "line"), [*routes.items()] * 2
    )
    assert {path.name for path in Path(out_dir).glob("route=*")} == {
        f"route={r}" for r in routes
    }


def test_daily_counts_include_late_rows_and_skip_replayed_batches(
    spark, tmp_path, feed
):
    def make_staging_df(*rows):
        columns = "file_hash", "created_on", "app"
        return make_df(
            spark, STAGING.schema, [dict(zip(columns, row), host="gw1") for row in rows]
        )

    ledger_rows = [
        {"id": 1, "file_hash": b"p", "is_complete": False},
        {"id": 2, "file_hash": b"c", "is_complete": True},
    ]
    ledger_df = make_df(spark, LEDGER.schema, ledger_rows)
    tables = TableSet(spark, tmp_path / "tables")
    future_ts = datetime(2037, 1, 1)
    batches = [
        make_staging_df(
            (b"p", START, None), (b"p", future_ts, None), (b"c", START, None)
        ),
        make_staging_df(
            (b"p", START, None),
            (b"p", START, None),
            (b"p", START, ""),
            (b"?", START, ""),
        ),
    ]
    feed(
        batches,
        lambda df, checkpoint: monitors.count_daily(df, ledger_df, tables, checkpoint),
    )
    assert_same_rows(
        tables.read(monitors.LIVE_COUNTS).drop("host"),
        [(START.date(), None, 3), (START.date(), "", 1), (future_ts.date(), None, 1)],
    )


def test_late_errors_trigger_and_update_alert(spark, tmp_path, feed):
    def make_errors_df(*seconds):
        return make_messages_df(
            spark, [{"at": 1}, *({"at": at, "id_severity": 3} for at in seconds)]
        )

    lookup_dfs = dictionary(spark, ["gw1"]), dictionary(spark, model.SEVERITIES)
    tables = TableSet(spark, tmp_path / "tables")
    batches = [
        make_errors_df(10, 10, 299, 10**8),
        make_errors_df(300, 599, 600),
        make_errors_df(0),
    ]
    feed(
        batches,
        lambda df, checkpoint: monitors.alert_on_errors(
            df, *lookup_dfs, tables, checkpoint
        ),
    )
    assert_same_rows(
        tables.read(monitors.ERROR_ALERTS), [("gw1", START, 6, START, START.date())]
    )


def test_late_row_does_not_overwrite_newer_host_status(spark, tmp_path, feed):
    def make_staging_df(*rows):
        columns = "host", "severity", "created_on", "msg"
        return make_df(spark, STAGING.schema, [dict(zip(columns, row)) for row in rows])

    early_ts = datetime(2000, 1, 1)
    tables = TableSet(spark, tmp_path / "tables")
    batches = [
        make_staging_df(("gw1", "err", START, "b"), ("GW1", "info", START, "x")),
        make_staging_df(("gw1", "crit", START, "a"), ("gw1", "emerg", early_ts, "z")),
    ]
    feed(batches, lambda df, checkpoint: monitors.track_hosts(df, tables, checkpoint))
    assert_same_rows(
        tables.read(monitors.HOST_STATUS).drop("bucket"),
        [
            ("gw1", 3, 3, early_ts, START, START, "b"),
            ("GW1", 1, 0, START, START, None, None),
        ],
    )
    # The second batch must not rewrite the other host's bucket, so two write folders remain.
    assert (
        len(
            {
                folder.partition("/")[0]
                for folder in tables.folders(monitors.HOST_STATUS)
            }
        )
        == 2
    )
