"""Tests for the physical plan properties that determine how jobs scale on a large cluster."""

from __future__ import annotations

import re

import pytest

from logloom.analytics.templates import mine_templates
from logloom.operators.dictionaries import with_id
from logloom.operators.ledger import select_pending_rows
from logloom.queries import records, texts, traffic, troubleshooting, upkeep
from logloom.sources import filesystem
from tests.helpers import dictionary, make_messages_df, get_physical_plan


@pytest.fixture
def large_cluster(spark):
    """Return a session with auto-broadcast off and skew thresholds low enough for test data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    return session


@pytest.mark.parametrize(
    "job",
    [
        records.parse_messages,
        records.structured_data_params,
        records.exclude_hosts_apps,
        records.normalize_records,
        texts.extract_fields,
        upkeep.message_view,
        troubleshooting.search_messages,
    ],
)
def test_row_level_jobs_have_no_shuffle_or_python_udf(spark, sample_dir, job):
    assert not re.search(
        r"\bExchange|Python|Arrow", get_physical_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        upkeep.check_references,
        upkeep.reconcile_daily_counts,
        upkeep.lagging_host_clocks,
        troubleshooting.severity_breakdown,
        troubleshooting.hourly_error_rate,
        troubleshooting.process_restarts,
    ],
)
def test_unused_msg_column_is_pruned(spark, sample_dir, job):
    assert not re.search(r"\bmsg#", get_physical_plan(job(spark, sample_dir)))


def test_filter_on_parsed_fields_does_not_duplicate_regex_evaluation(spark, sample_dir):
    filtered_df = records.parse_messages(spark, sample_dir).filter(
        "host = 'a' AND year(local_ts) > 1"
    )
    assert get_physical_plan(filtered_df).count("regexp_extract(") == 1


def test_search_pushes_down_time_range_predicate(spark, sample_dir):
    plan = get_physical_plan(troubleshooting.search_messages(spark, sample_dir))
    assert re.search(r"PushedFilters: \[[^\n]*GreaterThanOrEqual\(created_on", plan)


@pytest.mark.parametrize(
    "job",
    [
        troubleshooting.latest_messages,
        troubleshooting.sample_per_host,
        traffic.top_talkers,
    ],
)
def test_top_n_jobs_apply_window_group_limit_before_shuffle(spark, sample_dir, job):
    assert re.search(
        "WindowGroupLimit .* Partial", get_physical_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "job", [upkeep.message_view, upkeep.check_references, traffic.top_talkers]
)
def test_unbounded_tables_have_no_broadcast_hint(large_cluster, sample_dir, job):
    assert "Broadcast" not in get_physical_plan(job(large_cluster, sample_dir))


def test_hot_host_or_file_key_uses_skew_join_when_broadcast_is_disabled(large_cluster):
    skewed_key = "string(IF(id % 3 = 0, 0, id % 5000))"
    skewed_df = large_cluster.range(0, 300_000, numPartitions=8).selectExpr(
        f"{skewed_key} AS host",
        f"binary({skewed_key}) AS file_hash",
        "md5(string(id)) AS msg",
    )
    lookup_df = large_cluster.range(5000).selectExpr(
        "id",
        "string(id) AS name",
        "binary(string(id)) AS file_hash",
        "FALSE AS is_complete",
    )
    for joined_df in (
        with_id(skewed_df, "host", lookup_df),
        select_pending_rows(skewed_df, lookup_df),
    ):
        total_df = joined_df.selectExpr("sum(length(msg))")
        assert total_df.collect() == [(32 * 300_000,)]
        assert "skew=true" in get_physical_plan(total_df)


def test_template_mining_broadcasts_only_app_lookup(spark, monkeypatch):
    write_parquet = filesystem.write_parquet
    plans = []

    def write_parquet_spy(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        write_parquet(df, *args, **kwargs)

    monkeypatch.setattr(filesystem, "write_parquet", write_parquet_spy)
    rows = [
        {"id_app": 0, "msg": f"link is {state}"} for state in ("up", "down", "slow")
    ]
    result_df = mine_templates(
        make_messages_df(spark, rows), dictionary(spark, ["vpn"])
    )
    assert (
        result_df.select("template", "template_size").collect()
        == [("link is <*>", 3)] * 3
    )
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", "".join(plans))) == {"id_app"}


@pytest.mark.parametrize(("word_count", "is_broadcast"), [(2, True), (500, False)])
def test_template_broadcast_depends_on_uncompressed_size(
    spark, word_count, is_broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    rows = [{"id_app": app_id, "msg": "again " * word_count} for app_id in range(200)]
    apps_df = dictionary(session, map(str, range(200)))
    result_df = mine_templates(make_messages_df(session, rows), apps_df)
    assert len(result_df.collect()) == 200
    assert ("Broadcast" in get_physical_plan(result_df)) == is_broadcast
