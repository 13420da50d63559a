"""Tests for year repair, using known cases and random files checked against a reference model."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from logloom import ImportSettings
from logloom.operators.years import repair_years
from logloom.plans.staging import validate_lines
from logloom.schemas import LOG_LINES
from tests import model
from tests.helpers import assert_same_rows, make_df, get_physical_plan

TIMES_SCHEMA = (
    "file_path string, line_no bigint, local_ts timestamp_ntz, offset_minutes int"
)

# Each case is one file, with a (raw timestamp, host, expected UTC timestamp) tuple per line.
CASES = {
    "collector ahead": [
        ("2023-12-31T23:59:55+01:00", "gw1", "2023-12-31 22:59:55"),
        ("2024-12-31T23:59:57+01:00", "gw1", "2023-12-31 22:59:57"),
        ("2024-12-31T23:59:57+01:00", "gw1", "2023-12-31 22:59:57"),
        ("2024-01-01T00:00:00+01:00", "gw1", "2023-12-31 23:00:00"),
    ],
    "collector behind": [
        ("2023-12-31T23:59:55+01:00", "gw1", "2023-12-31 22:59:55"),
        ("2023-01-01T00:00:00+01:00", "gw1", "2023-12-31 23:00:00"),
        ("2023-01-01T00:00:00+01:00", "gw1", "2023-12-31 23:00:00"),
        ("2024-01-01T00:00:00+01:00", "gw1", "2023-12-31 23:00:00"),
    ],
    "a repair drops the fraction": [
        ("2023-12-31T10:00:00.250Z", "gw1", "2023-12-31 10:00:00.25"),
        ("2024-12-31T10:00:01.750Z", "gw1", "2023-12-31 10:00:01"),
    ],
    "the first line is trusted": [
        ("2024-12-31T23:59:57Z", "gw1", "2024-12-31 23:59:57"),
        ("2024-01-01T00:00:00Z", "gw1", "2025-01-01 00:00:00"),
    ],
    "any month, any number of years": [
        ("2021-06-01T00:00:00Z", "gw1", "2021-06-01 00:00:00"),
        ("2024-06-02T00:00:00Z", "gw1", "2021-06-02 00:00:00"),
        ("2024-07-01T00:00:00Z", "gw1", "2024-07-01 00:00:00"),
    ],
    "the new year lacks the leap day": [
        ("2023-02-28T00:00:00Z", "gw1", "2023-02-28 00:00:00"),
        ("2024-02-29T00:00:00Z", "gw1", None),
    ],
    "an excluded line is no anchor": [
        ("2023-12-31T23:59:55Z", "nas", None),
        ("2024-12-31T23:59:57Z", "gw1", "2024-12-31 23:59:57"),
    ],
    "an untimed line keeps the anchor": [
        ("2023-12-31T23:59:55Z", "gw1", "2023-12-31 23:59:55"),
        ("2024-12-31T23:59:56Z", "gw1", "2023-12-31 23:59:56"),
        ("-", "gw1", None),
        ("2024-12-31T23:59:57Z", "gw1", "2023-12-31 23:59:57"),
    ],
}


def test_repairs_known_cases_from_raw_lines(spark):
    rows = [
        (name, n, *case)
        for name, cases in CASES.items()
        for n, case in enumerate(cases, 1)
    ]
    lines = [
        (name, n, f"<30>1 {raw_ts} {host} a 1 - - [x] y")
        for name, n, raw_ts, host, _ in rows
    ]
    settings = ImportSettings(excluded=["NAS"], assumed_year=2024)
    validated_df = validate_lines(make_df(spark, LOG_LINES.schema, lines), settings)
    expected = [(name, n, utc_ts) for name, n, _, host, utc_ts in rows if host != "nas"]
    assert_same_rows(
        validated_df.selectExpr("file_path", "line_no", "string(created_on)"), expected
    )


@pytest.mark.parametrize("block_bits", [3, 6, 14])
def test_random_files_match_reference_model_at_any_block_size(spark, block_bits):
    rng = random.Random(block_bits)
    rows = []
    expected = []
    for file_id in range(200):
        months = rng.choice([[12, 1], [12, 12, 12, 1], [12], [1, 2, 12]])
        line_numbers = sorted(rng.sample(range(-5, 4000), 3000 if file_id == 0 else 40))
        timestamps = [datetime(2023, 12, 1)]
        for _ in line_numbers[1:]:
            random_ts = datetime(
                rng.choice([2023] * 9 + [2022, 2024, 2030]), rng.choice(months), 9
            )
            timestamps.append(rng.choice([timestamps[-1], random_ts, random_ts]))
        for line_no, ts, repaired in zip(
            line_numbers, timestamps, model.repair(timestamps)
        ):
            rows.append((str(file_id), line_no, ts, 0))
            expected.append((str(file_id), line_no, *repaired))
    assert {"ahead", "behind", "none"} == {repair for _, _, repair, _ in expected}

    rng.shuffle(rows)
    result_df = repair_years(make_df(spark, TIMES_SCHEMA, rows), block_bits)
    assert_same_rows(
        result_df.select("file_path", "line_no", "repair", "fixed_ts"), expected
    )


def test_anchor_propagates_across_repaired_blocks(spark):
    wrong_years = [datetime(2024, 12, 31), datetime(2023, 1, 1)]
    timestamps = [datetime(2023, 12, 31), *wrong_years * 300]
    result_df = repair_years(
        make_df(
            spark, TIMES_SCHEMA, [("f", n, t, 0) for n, t in enumerate(timestamps)]
        ),
        3,
    )
    assert dict(result_df.groupBy("repair").count().collect()) == dict(
        none=1, ahead=300, behind=300
    )


def test_plan_has_no_join_when_no_repair_is_needed(spark):
    rows = [("f", 1, datetime(2023, 12, 31), 0), ("f", 2, datetime(2024, 1, 1), 0)]
    assert "Join" not in get_physical_plan(
        repair_years(make_df(spark, TIMES_SCHEMA, rows))
    )
