"""Integration tests for imports and store maintenance, using on-disk folders and stores."""

from __future__ import annotations

import os
import re
import time
from datetime import date, datetime, timedelta

import pytest

from logloom import Store, message_view, register_views
from logloom.analytics.audit import detect_host_clock_lag
from logloom.plans import publishing
from logloom.schemas import (
    COUNTS,
    LEDGER,
    MESSAGES,
    NAMES,
    STAGED_LINES,
    STAGING,
)
from logloom.sources.scratch import materialize
from tests.helpers import (
    assert_same_rows,
    make_df,
    line,
    make_messages_df,
    get_physical_plan,
    write_files,
)

NOW = datetime(2024, 2, 1)
MINUTE = timedelta(minutes=1)


def sum_by_day(df, value_expr: str) -> dict[int, int]:
    return dict(
        df.selectExpr("day(msg_date) AS d", f"{value_expr} AS n")
        .groupBy("d")
        .sum("n")
        .collect()
    )


@pytest.fixture
def fragmented(spark, tmp_path) -> Store:
    """Build a store with three days of data in three appends. Host ``nas`` is only on day two."""
    store = Store(spark, tmp_path / "store")
    rows = [
        {"at": n % 3 * 86400, "id_host": int(n % 6 == 1), "msg": f"m{n}"}
        for n in range(900)
    ]
    for start in (0, 300, 600):
        store.copy_in(
            MESSAGES,
            make_messages_df(spark, rows).filter(
                f"id BETWEEN {start} AND {start + 299}"
            ),
        )
    names = [
        ("host", 0, "gw1"),
        ("host", 1, "nas"),
        ("facility", 0, "kern"),
        ("severity", 6, "info"),
    ]
    store.append(
        NAMES, make_df(spark, NAMES.schema, [*names, ("payload_type", 0, "rfc5424")])
    )
    store.publish()
    return store


def test_views_support_sql_and_partition_pruning(spark, fragmented):
    register_views(fragmented)
    host_counts_df = spark.sql("SELECT host, count(*) FROM v_syslog_msg GROUP BY host")
    assert_same_rows(host_counts_df, [("gw1", 750), ("nas", 150)])
    one_day_df = message_view(fragmented, datetime(2024, 1, 2), datetime(2024, 1, 3))
    assert one_day_df.count() == 300
    assert "PartitionFilters: [isnotnull(msg_date" in get_physical_plan(one_day_df)
    sql_df = spark.sql("SELECT msg FROM v_syslog_msg WHERE msg_date = '2024-01-02'")
    assert (
        sql_df.count() == 300
        and "PartitionFilters: [isnotnull(msg_date" in get_physical_plan(sql_df)
    )


def test_polling_views_refresh_without_publish_callback(spark, fragmented, monkeypatch):
    monkeypatch.setattr(Store, "expect_readers", lambda store, on_publish: None)
    register_views(fragmented, poll=timedelta(milliseconds=50))
    fragmented.copy_in(MESSAGES, make_messages_df(spark, [{}]))
    fragmented.publish()
    deadline = time.monotonic() + 60
    while spark.table("v_syslog_msg").count() == 900:
        assert time.monotonic() < deadline
    register_views(fragmented)


def test_message_ids_preserve_line_order_through_staging(spark, tmp_path, monkeypatch):
    common_fields = dict.fromkeys(
        ["file_path", "facility", "severity", "host", "payload_type"], "x"
    )
    lines = [
        common_fields
        | {
            "line_no": n,
            "file_hash": b"h",
            "msg": str(n),
            "created_on": NOW + n * MINUTE,
        }
        for n in range(1, 2001)
    ]
    store = Store(spark, tmp_path)
    plans = []
    add_batch = publishing.add_batch
    publishing.load_staging(
        store, make_df(spark, STAGED_LINES.schema, lines).repartition(4, "msg")
    )

    def add_batch_spy(store, accepted_df, *args):
        plans.append(get_physical_plan(accepted_df))
        add_batch(store, accepted_df, *args)

    monkeypatch.setattr(publishing, "add_batch", add_batch_spy)
    publishing.complete_import(store)
    assert [int(row.msg) for row in sorted(store.messages.collect())] == list(
        range(1, 2001)
    )
    assert_same_rows(
        detect_host_clock_lag(store.messages, store.hosts), [("x", 2000, 0, 0.0, None)]
    )
    assert re.search(r"PushedFilters: \[[^\n]*GreaterThanOrEqual\(created_on", plans[0])
