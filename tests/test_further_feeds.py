"""Tests for jobs that read feeds outside the store."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime, timedelta

from logloom.queries import records, texts, troubleshooting
from tests.helpers import assert_same_rows, connect_duckdb


def test_resent_file_is_deduplicated_to_smallest_valid_path(spark, sample_dir):
    union_sql = "(FROM log_records UNION ALL FROM resent_records)"
    expected = connect_duckdb(sample_dir).execute(
        records.IMPORT_RECORDS_SQL.replace("log_records", union_sql)
    )
    assert_same_rows(
        records.import_resent_records(spark, sample_dir), expected.fetchall()
    )


def test_most_foreign_lines_get_a_timestamp_and_epoch_times_are_exact(
    spark, sample_dir
):
    parsed = {
        row[:2]: row for row in records.parse_foreign_lines(spark, sample_dir).collect()
    }
    assert sum(bool(row.local_ts and row.host) for row in parsed.values()) > 0.9 * len(
        parsed
    )

    fraction_lengths = set()
    for *key, line in (
        connect_duckdb(sample_dir).execute("FROM foreign_lines").fetchall()
    ):
        if epoch_match := re.match(
            r"(?a)(?:<\d+>1 )?(\d{10})(\d{3}|\.\d+|) ([a-z]\S+) \S+ \S", line
        ):
            micros = int(epoch_match[2].lstrip(".").ljust(6, "0")[:6])
            expected_ts = datetime(1970, 1, 1) + timedelta(
                0, int(epoch_match[1]), micros
            )
            assert (parsed[*key].local_ts, parsed[*key].host) == (
                expected_ts,
                epoch_match[3],
            )
            assert (
                line.endswith(f"{parsed[*key].app} {parsed[*key].msg}")
                or ">1 " not in line
            )
            fraction_lengths.add(len(epoch_match[2]))
    assert {3, 10} <= fraction_lengths


def test_frequent_templates_cover_most_audit_messages(spark, sample_dir):
    rows_by_id = {
        row.id: row for row in texts.mine_audit_templates(spark, sample_dir).collect()
    }
    messages = (
        connect_duckdb(sample_dir).execute("SELECT id, msg FROM audit_msg").fetchall()
    )
    assert len(rows_by_id) == len(messages)
    assert sum(row.template_size >= 5 for row in rows_by_id.values()) > 0.9 * len(
        messages
    )


def test_most_probe_outages_rank_an_upstream_host_first(spark, sample_dir):
    candidates_by_outage = defaultdict(list)
    for row in (
        troubleshooting.probe_root_causes(spark, sample_dir).orderBy("place").collect()
    ):
        candidates_by_outage[row.outage_id].append(row)
    for candidates in candidates_by_outage.values():
        assert [row.place for row in candidates] == list(range(1, len(candidates) + 1))
        assert len(candidates) >= candidates[0].host_count
    upstream_first = [
        candidates[0].failing_dependents > 0
        for candidates in candidates_by_outage.values()
    ]
    assert sum(upstream_first) > 0.9 * len(candidates_by_outage) > 0
