"""Tests for approximate and model-based jobs: error bounds, holdout accuracy and injected patterns.

The injected message texts are synthetic.
"""

from __future__ import annotations

import random
import string
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from logloom import Snapshot
from logloom.analytics import (
    behaviour,
    classification,
    estimates,
    outages,
    search,
    templates,
    volume,
)
from logloom.queries import texts, traffic, troubleshooting
from logloom.queries.presets import NAMED_COUNTS_SQL, NAMED_MESSAGES_SQL
from logloom.schemas import COUNTS
from logloom.sources.releases import TableSet
from tests import model
from tests.helpers import (
    START,
    assert_same_rows,
    dictionary,
    make_df,
    make_messages_df,
    connect_duckdb,
)


def query_named_messages(data_dir: str, statement: str) -> list[tuple]:
    return (
        connect_duckdb(data_dir)
        .execute(f"WITH {NAMED_MESSAGES_SQL} {statement}")
        .fetchall()
    )


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_distinct_texts_within_five_percent(spark, data_dir):
    exact_counts = query_named_messages(
        data_dir,
        "SELECT msg_date, count(*), count(DISTINCT msg) FROM named GROUP BY ROLLUP (msg_date)",
    )
    actual = {
        day: counts
        for day, *counts in texts.approx_distinct_texts(spark, data_dir).collect()
    }
    assert actual == {
        day: [count, approx_count(distinct)] for day, count, distinct in exact_counts
    }


def test_approx_weekly_addresses_within_five_percent(spark, data_dir):
    addresses_by_day = defaultdict(set)
    for day, text in query_named_messages(data_dir, "SELECT msg_date, msg FROM named"):
        addresses_by_day[day] |= {
            w.partition("=")[2]
            for w in text.split(" ")
            if w.startswith(("src=", "from="))
        }

    def expected_distinct(end_date: date, days: int):
        return approx_count(
            len(
                {
                    a
                    for n in range(days)
                    for a in addresses_by_day.get(end_date - timedelta(n), ())
                    if a
                }
            )
        )

    actual = {
        day: counts
        for day, *counts in texts.approx_weekly_addresses(spark, data_dir).collect()
    }
    assert actual == {
        day: [expected_distinct(day, 1), expected_distinct(day, 7)]
        for day in addresses_by_day
    }


def test_address_sketches_persist_across_batches(spark, tmp_path):
    tables = TableSet(spark, tmp_path)
    batches = [
        (0, range(60_000)),
        (1, range(30_000, 90_000)),
        (1, range(30_000, 30_100)),
    ]
    for day, addresses in batches:
        batch_df = make_messages_df(
            spark, [{"at": day * 86400, "msg": f"src={a}"} for a in addresses]
        )
        sketches = estimates.update_address_sketches(batch_df, tables)
    day1, day2, day3 = (START.date() + timedelta(n) for n in range(3))
    assert estimates.estimate_distinct_addresses(sketches, day1, day2).first()[
        0
    ] == approx_count(90_000)
    assert estimates.estimate_distinct_addresses(sketches, day2, day3).first()[
        0
    ] == approx_count(60_000)
    assert estimates.estimate_distinct_addresses(sketches, day3, day3).first()[0] == 0


def test_sample_per_host_is_full_size_unbiased_and_deterministic(spark, data_dir):
    window_exprs = "row_number() OVER (h ORDER BY created_on, id), count(*) OVER h"
    rows = query_named_messages(
        data_dir,
        f"SELECT id, id_host, {window_exprs} FROM named WINDOW h AS (PARTITION BY id_host)",
    )
    rank_by_id = {r[0]: r[2] for r in rows}
    totals = {r[1]: r[3] for r in rows}
    sample = troubleshooting.sample_per_host(spark, data_dir).collect()
    assert Counter(row.id_host for row in set(sample)) == {
        h: min(n, 50) for h, n in totals.items()
    }
    assert all(row.weight == max(totals[row.id_host] / 50, 1) for row in sample)
    in_first_half = [
        2 * rank_by_id[row.id] <= totals[row.id_host]
        for row in sample
        if row.weight > 2
    ]
    assert abs(np.mean(in_first_half) - 0.5) <= 0.01 + 2 / len(in_first_half) ** 0.5

    repartitioned_df = Snapshot(spark, data_dir).messages.repartition(5)
    assert_same_rows(search.sample_per_host(repartitioned_df), sample)
    assert set(search.sample_per_host(repartitioned_df, seed=1).collect()) != set(
        sample
    )


@pytest.mark.parametrize(
    "job, label, also_predicted, error_ratio",
    [
        (texts.predict_severity, "severity", "false", 0.6),
        (texts.infer_missing_app, "app", "id_app IS NULL", 0.5),
    ],
)
def test_classifiers_beat_majority_class_baseline_on_holdout(
    spark, any_size_dir, job, label, also_predicted, error_ratio
):
    train_filter = f"{label} IS NOT NULL AND created_on < '{texts.TRAINING_END}'"
    label_counts = Counter(
        name
        for (name,) in query_named_messages(
            any_size_dir, f"SELECT {label} FROM named WHERE {train_filter}"
        )
    )
    predict_filter = f"{label} IS NOT NULL AND NOT ({train_filter}) OR {also_predicted}"
    predictions = job(spark, any_size_dir).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        query_named_messages(
            any_size_dir, f"SELECT id, {label} FROM named WHERE {predict_filter}"
        ),
    )
    assert {predicted for *_, predicted in predictions} <= set(label_counts)

    holdout = [
        (actual, predicted)
        for _, actual, predicted in predictions
        if actual is not None
    ]
    error_count = sum(actual != predicted for actual, predicted in holdout)
    assert error_count <= error_ratio * sum(
        actual != max(label_counts, key=label_counts.get) for actual, _ in holdout
    )


def test_unseen_texts_fall_back_to_tokens_then_majority_class(spark):
    train_rows = [("disk 1 failed", 3), ("all well", 6), ("all well", 6)]
    test_rows = [("disk 22 failed", 7), ("fan FAILED", 7), ("", 7), ("", 7), ("", 7)]
    messages_df = make_messages_df(
        spark, [{"msg": msg, "id_severity": s} for msg, s in train_rows + test_rows]
    )
    training_end = START + timedelta(seconds=len(train_rows))
    result_df = classification.predict_severity(
        messages_df, dictionary(spark, model.SEVERITIES), training_end
    )
    assert [row.predicted_severity for row in sorted(result_df.collect())] == [
        "err"
    ] * 2 + ["info"] * 3


def test_forecast_is_no_worse_than_seasonal_naive_baseline(spark, any_size_dir):
    statement = "SELECT host, msg_date, sum(msg_count) FROM counts WHERE host NOTNULL GROUP BY ALL"
    rows = (
        connect_duckdb(any_size_dir)
        .execute(f"WITH {NAMED_COUNTS_SQL} {statement}")
        .fetchall()
    )
    totals = Counter({(host, day): total for host, day, total in rows})
    start = traffic.FORECAST_START
    baseline_days = {
        start + timedelta(n): start + timedelta(n % 7 - 7) for n in range(14)
    }
    hosts = {host for host, day in totals if day < start}

    forecasts = traffic.forecast_host_volume(spark, any_size_dir).collect()
    assert_same_rows(
        [row[:3] for row in forecasts],
        [(h, d, totals[h, d]) for h in hosts for d in baseline_days],
    )
    assert all(row.forecast_count >= 0 for row in forecasts)
    baseline_error = sum(
        abs(totals[host, baseline_days[day]] - actual)
        for host, day, actual, _ in forecasts
    )
    assert (
        sum(abs(forecast - actual) for *_, actual, forecast in forecasts)
        <= baseline_error
    )


def test_forecast_keeps_weekly_seasonality_and_ignores_spikes_and_future_data(spark):
    def typical_count(day: date) -> int:
        return 10 if day.weekday() > 4 else 100

    history = {
        START.date() - timedelta(n): typical_count(START - timedelta(n))
        for n in range(1, 40)
    }
    history |= {START.date() - timedelta(4): 9000, START.date(): 5000}
    counts_df = make_df(
        spark,
        COUNTS.schema,
        [(n, 0, None, *day_count) for n, day_count in enumerate(history.items())],
    )
    forecasts = volume.forecast_host_volume(
        counts_df, dictionary(spark, ["gw1"]), START.date()
    ).collect()
    assert [row.forecast_count for row in forecasts] == [
        typical_count(row.msg_date) for row in forecasts
    ]


def test_hosts_are_assigned_to_nearest_centroid(spark, any_size_dir):
    hours = "SELECT host, list(hour(created_on)) FROM named WHERE host IS NOT NULL GROUP BY host"
    hours = dict(query_named_messages(any_size_dir, f"{hours} HAVING count(*) >= 24"))
    assignments = traffic.cluster_hosts_by_rhythm(spark, any_size_dir).collect()
    assert_same_rows(
        [row[:2] for row in assignments], [(host, len(hours[host])) for host in hours]
    )

    profiles = np.array(
        [np.bincount(hours[r.host], minlength=24) / r.msg_count for r in assignments]
    )
    labels = np.array([row.cluster_no for row in assignments])
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    distances = np.linalg.norm(
        profiles - [centroids[label] for label in labels], axis=1
    )
    min_distances = np.min(
        [np.linalg.norm(profiles - c, axis=1) for c in centroids.values()], axis=0
    )
    assert set(centroids) <= {0, 1, 2, 3} and np.allclose(
        distances, [row.distance for row in assignments]
    )
    assert np.mean(distances <= min_distances + 1e-12) >= 0.98
    assert (distances**2).sum() <= 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(
    "message_count, expected", [(23, []), (24, [("gw1", 24, 0, 0.0)])]
)
def test_clustering_handles_fewer_hosts_than_clusters(spark, message_count, expected):
    messages_df = make_messages_df(spark, [{}] * message_count)
    hosts_df = dictionary(spark, ["gw1"])
    assert_same_rows(
        behaviour.cluster_hosts_by_hourly_activity(messages_df, hosts_df), expected
    )


def test_mine_templates_recovers_ground_truth_templates(spark):
    rng = random.Random(0)

    def random_name() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    generators = {
        "user <*> logged in from <*>": lambda: f"user {random_name()} logged in from {random_name()}",
        "<*> left": lambda: f"{random_name()} left",
        "job # ended state=<*>": lambda: f"job 7 ended state={rng.choice(['ok', 'lost', 'late'])}",
        "link # is up": lambda: f"link eth{rng.randrange(9)} is up",
        "link # is down": lambda: "link eth0  is down",
        **{word: word.lower for word in ("started", "stopped", "reloaded", "")},
    }
    ground_truth = rng.choices(list(generators), k=900)
    messages_df = make_messages_df(
        spark, [{"msg": generators[template]()} for template in ground_truth]
    )
    result_df = templates.mine_templates(messages_df, dictionary(spark, []))
    expected = [
        (i, template, ground_truth.count(template))
        for i, template in enumerate(ground_truth)
    ]
    assert_same_rows(result_df.select("id", "template", "template_size"), expected)
    assert result_df.select("template_id").distinct().count() == len(generators)


def test_every_message_gets_one_mined_template(spark, data_dir):
    result_df = texts.mine_templates(spark, data_dir).filter("template IS NOT NULL")
    assert_same_rows(
        result_df.select("id", "app"),
        query_named_messages(data_dir, "SELECT id, app FROM named"),
    )


def test_hourly_anomaly_score_uses_per_host_baseline(spark):
    rng = random.Random(0)
    baseline_texts = [["tick 1", "tock 2"], ["disk 3 failed", "tick 1"]]
    rows = [
        {"id_host": h, "at": n * 360, "msg": rng.choice(baseline_texts[h])}
        for h in (0, 1)
        for n in range(480)
    ]
    rows += [
        {"id_host": h, "at": 30 * 3600, "msg": "disk 9 failed"}
        for h in (0, 1)
        for _ in range(4)
    ]
    lookup_dfs = (
        dictionary(spark, entries)
        for entries in (["calm", "ailing"], [], model.SEVERITIES)
    )
    scored_df = behaviour.score_hourly_anomalies(
        make_messages_df(spark, rows), *lookup_dfs
    )
    second_highest, highest = scored_df.orderBy("score").tail(2)
    assert highest[:3] == ("calm", START + timedelta(hours=30), 14)
    assert (highest.main_severity, highest.main_template) == ("info", "disk # failed")
    assert highest.score > 1.5 * second_highest.score


def test_every_host_hour_gets_a_score(spark, data_dir):
    result_df = traffic.unusual_host_hours(spark, data_dir).filter("abs(score) < 1000")
    hourly_sql = "SELECT host, date_trunc('hour', created_on), count(*) FROM named WHERE host NOTNULL"
    assert_same_rows(
        result_df.select("host", "hour_start", "msg_count"),
        query_named_messages(data_dir, f"{hourly_sql} GROUP BY ALL"),
    )


def test_ranks_root_causes_of_two_concurrent_outages(spark):
    hosts = ["db", "web1", "web2", "dead", "app1", "app2", "bystander"]
    upstreams = {"web1": "db", "web2": "db", "db": "bystander"}
    burst_times = {"db": 280, "web1": 310, "web2": 320, "app1": 300, "app2": 305}
    rows = [
        {"id_host": hosts.index(h), "msg": f"ok upstream={up}"}
        for h, up in upstreams.items()
    ]
    for host, offset_seconds in [*burst_times.items(), ("bystander", 9000)]:
        msg = "timeout upstream=dead" if host.startswith("app") else "failed"
        rows += [
            {
                "id_host": hosts.index(host),
                "at": offset_seconds,
                "id_severity": 3,
                "msg": msg,
            }
        ] * 3
    lookup_dfs = dictionary(spark, hosts), dictionary(spark, model.SEVERITIES)
    result_df = outages.rank_root_causes(make_messages_df(spark, rows), *lookup_dfs)
    assert_same_rows(
        result_df.select(
            "host_count", "place", "host", "error_count", "failing_dependents"
        ),
        [
            *[(3, 1, "db", 3, 2), (3, 2, "web1", 3, 0), (3, 3, "web2", 3, 0)],
            *[(2, 1, "dead", 0, 2), (2, 2, "app1", 3, 0), (2, 3, "app2", 3, 0)],
        ],
    )


def test_root_cause_candidates_are_ranked_by_score_per_outage(spark, data_dir):
    candidates_by_outage = defaultdict(list)
    for row in (
        troubleshooting.incident_root_causes(spark, data_dir).orderBy("place").collect()
    ):
        candidates_by_outage[row.outage_id].append(row)
    assert candidates_by_outage
    for candidates in candidates_by_outage.values():
        scores = [row.score for row in candidates]
        assert len(candidates) > 1
        assert [row.place for row in candidates] == list(range(1, len(candidates) + 1))
        assert (
            scores == sorted(scores, reverse=True) and 0 <= scores[-1] <= scores[0] <= 1
        )
