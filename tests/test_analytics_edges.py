"""Boundary tests for the analytics, with hand-computed results. All messages are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from logloom.analytics import (
    audit,
    errors,
    estimates,
    outages,
    search,
    security,
    volume,
)
from logloom.schemas import COUNTS, LEDGER, STAGING
from tests import model
from tests.helpers import START, assert_same_rows, dictionary, make_df, make_messages_df

HOUR, DAY, TICK = 3600, 86_400, 1e-6
CRIT, ERR = 2, 3
FIRST_DAY = date(2024, 1, 1)
SECOND_DAY = date(2024, 1, 2)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


@pytest.fixture
def messages(spark):
    """Return a messages DataFrame factory taking space-separated column names and row tuples."""
    return lambda columns, *rows: make_messages_df(
        spark, [dict(zip(columns.split(), r)) for r in rows]
    )


@pytest.fixture
def hosts(spark):
    return dictionary(spark, ["gw1", "gw2"])


@pytest.fixture
def severities(spark):
    return dictionary(spark, model.SEVERITIES)


def test_incident_continues_across_gap_of_exactly_ten_minutes(
    messages, hosts, severities
):
    df = messages(
        "at id_severity id_app msg",
        *[
            (0, ERR, 1, "first"),
            (0, ERR, None, "tied"),
            (600, CRIT, 2, "still"),
            (900, 6, 3, "ok"),
        ],
        (1200 + TICK, ERR, None, "next"),
    )
    expected = [
        ("gw1", at(0), at(600), 3, 2, "crit", "first"),
        ("gw1", at(1200 + TICK), at(1200 + TICK), 1, 0, "err", "next"),
    ]
    assert_same_rows(errors.sessionize_errors(df, hosts, severities), expected)


def test_rapid_restart_threshold_includes_exactly_five_minutes(spark, messages, hosts):
    pid_events = [
        (0, 1),
        (1, None),
        (2, 1),
        (DAY - 10, 2),
        (DAY + 290, 1),
        (DAY + 590 + TICK, 3),
    ]
    df = messages(
        "at pid id_app", *((*row, 0) for row in [*pid_events, (DAY + 590 + TICK, 4)])
    )
    expected = [("gw1", "vpn", FIRST_DAY, 1, 0, 2), ("gw1", "vpn", SECOND_DAY, 3, 2, 4)]
    assert_same_rows(
        errors.count_process_restarts(df, hosts, dictionary(spark, ["vpn"])), expected
    )


def test_logging_gap_must_exceed_one_day(messages, hosts):
    df = messages(
        "at msg", (0, "a"), (DAY, "z"), (DAY, "last"), (2 * DAY + TICK, "back")
    )
    expected = [("gw1", at(DAY), at(2 * DAY + TICK), DAY, "last")]
    assert_same_rows(errors.find_logging_gaps(df, hosts), expected)


def test_rolling_error_rate_includes_23_preceding_hours(messages, hosts, severities):
    df = messages(
        "at id_severity", (HOUR - TICK, ERR), (24 * HOUR - TICK, 99), (24 * HOUR, 6)
    )
    expected = [
        (at(0), 1, 1, 1.0),
        (at(23 * HOUR), 1, 0, 0.5),
        (at(24 * HOUR), 1, 0, 0.0),
    ]
    assert_same_rows(
        errors.compute_hourly_error_rate(df, hosts, severities).drop("host"), expected
    )


def test_login_burst_window_excludes_failure_exactly_ten_minutes_old(messages):
    def make_failures(address, *times):
        return [
            (time, f"login failed from={address}", n % 2)
            for n, time in enumerate(times)
        ]

    rows = make_failures("calm", DAY - 300, *[DAY + 300] * 9) + make_failures(
        "", *[0] * 10
    )
    rows += make_failures("busy", DAY - 300 + TICK, *[DAY + 300] * 9)
    expected = [("busy", SECOND_DAY, 10, at(DAY + 300), 9, 2)]
    assert_same_rows(
        security.detect_failed_login_bursts(messages("at msg id_host", *rows)), expected
    )


def test_session_is_closed_only_by_next_event_of_same_process(messages):
    open_msg = "session opened user=ann"
    close_msg = "session closed user=ann"
    df = messages(
        "at pid msg",
        *[(0, 1, open_msg), (5, 1, open_msg), (5, 1, close_msg), (6, 1, close_msg)],
        *[
            (0, None, open_msg),
            (1, None, close_msg),
            (0, 2, "session opened "),
            (2 - TICK, 2, close_msg),
        ],
    )
    result_df = security.build_login_sessions(df)
    assert_same_rows(
        result_df.select("open_id", "user_name", "close_id", "duration_seconds"),
        [
            (0, "ann", None, None),
            (1, "ann", 2, 0),
            (4, "ann", None, None),
            (6, None, 7, 1),
        ],
    )


def test_denial_matches_latest_lease_at_or_before_its_timestamp(messages):
    deny_msg = "action=deny src=10.0.0.1"
    lease_prefix = "lease granted addr=10.0.0.1 device="
    df = messages(
        "at msg id_host",
        *[
            (5, deny_msg, 0),
            (5, f"{lease_prefix}a", 0),
            (5, f"{lease_prefix}b", 0),
            (5, lease_prefix, 0),
        ],
        *[(5 + TICK, f"{lease_prefix}c", 0), (5 - TICK, deny_msg, 0), (9, deny_msg, 1)],
    )
    result_df = security.attribute_denials_to_devices(df).select(
        "id", "lease_id", "device"
    )
    assert_same_rows(result_df, [(0, 2, "b"), (5, None, None), (6, None, None)])


def test_volume_spike_must_exceed_three_standard_deviations(spark, hosts):
    rows = [
        (0, host, None, FIRST_DAY + timedelta(day), count)
        for host, last_count in enumerate([16, 17])
        for day, count in enumerate([8, 12] * 14 + [last_count])
    ]
    result_df = volume.detect_volume_spikes(make_df(spark, COUNTS.schema, rows), hosts)
    assert_same_rows(result_df, [("gw2", date(2024, 1, 29), 17, 10.0, 2.0)])


def test_collapse_repeats_splits_on_value_changes_but_not_time_gaps(messages):
    df = messages(
        "at msg id_app",
        *[(0, "up", None), (DAY, "up", None), (DAY, "up ", None), (DAY, "up ", 1)],
        (-1, "up", None),
    )
    result_df = search.collapse_repeats(df).select(
        "first_id", "last_on", "repeat_count"
    )
    assert_same_rows(result_df, [(4, at(DAY), 3), (2, at(DAY), 1), (3, at(DAY), 1)])


def test_error_context_extends_three_rows_and_breaks_ties_by_id(messages, severities):
    df = messages("at id_severity", *((0, level) for level in [6, CRIT, ERR, 6, 99, 6]))
    result_df = search.get_error_context(df, severities).select(
        "distance", "id", "severity"
    )
    expected = [
        (-1, 0, "info"),
        (0, 1, "crit"),
        (1, 2, "err"),
        (2, 3, "info"),
        (3, 4, None),
    ]
    assert_same_rows(result_df, expected)


def test_ingest_lag_rounds_down_and_one_day_threshold_is_exclusive(spark, messages):
    ledger_rows = [
        {"id": n, "is_complete": n < 2, "completed_on": at(n * (DAY + 1))}
        for n in range(3)
    ]
    df = messages("at id_file", (0.5, 0), (1.5, 0), (TICK, 1), (0, 1), (0, 2), (0, 3))
    result_df = audit.compute_ingest_lag(df, make_df(spark, LEDGER.schema, ledger_rows))
    assert_same_rows(result_df, [(FIRST_DAY, 4, -1, DAY + 1, DAY + 1, 1)])


def test_backward_clock_step_must_exceed_one_minute(messages, hosts):
    df = messages(
        "at id_host id_file", (200, 9, 0), (140, 0, 0), (80 - TICK, 1, 0), (-500, 1, 1)
    )
    expected = [("gw1", 1, 0, 0.0, None), ("gw2", 2, 1, 0.5, 60)]
    assert_same_rows(audit.detect_host_clock_lag(df, hosts), expected)


def test_host_aliases_ignore_case_and_domain_and_exclude_ip_addresses(spark):
    hosts_df = dictionary(
        spark, ["nas", "NAS.lan", "nas2", "10.0.0.1", "10.0.0.2", "db", "DB"]
    )
    counts_df = make_df(
        spark, COUNTS.schema, [(0, 0, None, FIRST_DAY, 4), (1, 1, None, FIRST_DAY, 5)]
    )
    assert_same_rows(
        audit.find_host_aliases(counts_df, hosts_df),
        [("nas", "NAS.lan", 4), ("db", "DB", 0)],
    )


def test_year_repairs_are_flagged_only_when_most_rows_are_repaired(spark):
    repairs_by_file = {
        "half": ["none", "ahead", None],
        "most": ["none", "behind", "ahead"],
        "ok": ["none"],
    }
    rows = [
        (path, *line)
        for path in repairs_by_file
        for line in enumerate(repairs_by_file[path], 1)
    ]
    repaired_df = make_df(
        spark, "file_path string, line_no bigint, repair string", rows
    )
    expected = [("half", 2, 1, 0, 2, False), ("most", 3, 1, 1, 2, True)]
    assert_same_rows(audit.audit_year_repairs(repaired_df), expected)


def test_future_date_check_includes_files_missing_from_ledger(spark):
    ledger_df = make_df(
        spark, LEDGER.schema, [{"file_hash": b"known", "inserted_on": START}]
    )
    rows = [(b"known", "ok", DAY - TICK), (b"known", "a", DAY), (b"?", "ok", 5 * DAY)]
    rows += [(b"?", "b", 7 * DAY)]
    staged_rows = [
        {"file_hash": h, "host": host, "created_on": at(time)} for h, host, time in rows
    ]
    result_df = audit.find_future_dated_hosts(
        make_df(spark, STAGING.schema, staged_rows), ledger_df, at(5 * DAY)
    )
    assert_same_rows(result_df, [("a", 1, 1, 1), ("b", 1, 1, 2)])


def test_empty_input_returns_grand_total_row(spark, messages, severities):
    breakdown_df = errors.compute_severity_breakdown(
        messages(""), dictionary(spark, ["kern"]), severities
    )
    assert_same_rows(breakdown_df, [(None, None, 0, 0, None, None)])
    assert_same_rows(estimates.estimate_distinct_texts(messages("")), [(None, 0, 0)])


def test_ranks_every_host_in_large_outage(spark, messages, severities, small_slices):
    host_names = [f"host{host_id:02d}" for host_id in range(31)]
    rows = [
        (host_id, host_id, ERR, "timeout upstream=host00") for host_id in range(31)
    ] * 3
    outage_df = messages("at id_host id_severity msg", *rows)
    result_df = outages.rank_root_causes(
        outage_df, dictionary(spark, host_names), severities
    )
    assert_same_rows(result_df.select("place", "host"), enumerate(host_names, 1))
