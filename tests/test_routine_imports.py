"""Tests for routine imports: read retries, error reporting and remote file listing."""

from __future__ import annotations

import os
from datetime import date
from types import SimpleNamespace

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from logloom import LogFolder
from logloom.operators.parsing import parse_messages
from logloom.operators.views import volume_view
from logloom.schemas import LOG_LINES
from logloom.sources import log_folder
from logloom.sources.scratch import materialize
from tests.helpers import assert_same_rows, make_df, line, write_files

NOT_UTF8 = os.fsdecode(b"\xff")


def test_transient_error_fails_task_to_trigger_spark_retry(spark, tmp_path):
    folder = LogFolder(spark, write_files(tmp_path, {}))
    (tmp_path / "syslog_1").symlink_to("syslog_1")
    files_df = make_df(spark, "file_path string, size_bytes bigint", [("syslog_1", 9)])
    with pytest.raises(Exception, match="OSError"):
        folder.read_lines(files_df, report_errors=True).collect()


def test_reports_error_after_retries_are_exhausted(monkeypatch):
    task_context = SimpleNamespace(attemptNumber=iter(range(3)).__next__)
    monkeypatch.setattr(log_folder.TaskContext, "get", lambda: task_context)
    for _ in range(2):
        with pytest.raises(TimeoutError):
            log_folder.format_error_or_retry(TimeoutError("no answer"))
    assert (
        log_folder.format_error_or_retry(TimeoutError("no answer"))
        == "TimeoutError: no answer"
    )


def test_remote_listing_matches_local_listing(tmp_path):
    root = write_files(tmp_path, {"a/syslog_1": b"abc", NOT_UTF8: b""})
    remote_listing, local_listing = (
        [
            tuple(file.values())
            for file in log_folder._list_shard(fs, base_dir, "", True, 0, 1)
        ]
        for fs, base_dir in [
            (SubTreeFileSystem(str(tmp_path.parent), LocalFileSystem()), tmp_path.name),
            (LocalFileSystem(), root),
        ]
    )
    assert len(remote_listing) == 2
    assert_same_rows(remote_listing, local_listing)
