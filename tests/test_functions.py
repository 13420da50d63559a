"""Edge-case tests for column expressions."""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from logloom import ImportSettings
from logloom.functions import files, priority, text, times
from tests.awkward import DST_GAP_TIME, KELVIN_CLOCKD, EMOJI
from tests.helpers import make_df


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, data_type: str, cases: dict) -> None:
        df = make_df(spark, f"x {data_type}", [(value,) for value in cases])
        assert dict(df.select("x", column_fn(F.col("x"))).collect()) == cases

    return assert_outputs


def test_to_int32_accepts_only_decimal_32_bit_integers(check):
    valid = {"42": 42, "+7": 7, "-3": -3, "007": 7, " 5\t": 5, "-2147483648": -(2**31)}
    invalid = [
        "-",
        "",
        "ID47",
        "1.5",
        "1e3",
        "0x10",
        "1_000",
        "2147483648",
        "\x001",
        "1 2",
        None,
    ]
    check(text.to_int32, "string", valid | dict.fromkeys(invalid))


def test_priority_maps_to_facility_and_severity(check):
    invalid = {-1: None, 192: None, None: None}
    check(
        priority.facility_name, "int", {0: "kern", 38: "auth", 191: "local7"} | invalid
    )
    check(
        priority.severity_name, "int", {0: "emerg", 38: "info", 191: "debug"} | invalid
    )
    check(
        priority.severity_code,
        "string",
        {"emerg": 0, "debug": 7, "ERR": None, None: None},
    )


def test_equals_any_is_exact_match_ignoring_ascii_case_only(check):
    non_matches = ["clockd2", " clockd", "clockd\n", KELVIN_CLOCKD, "axb", "", None]
    cases = {"clockd": True, "CLOCKD": True, "A.b": True} | dict.fromkeys(
        non_matches, False
    )
    check(lambda name: text.equals_any(name, ["ClockD", "a.b"]), "string", cases)
    check(lambda name: text.equals_any(name, []), "string", {"": False, "x": False})


def test_contains_text_treats_special_characters_literally(check):
    cases = {"at 100% (A+b)*": True, "100% aab": False}
    check(lambda msg: text.contains_text(msg, "% (a+B)*"), "string", cases)


def test_mask_numbers_masks_tokens_containing_digits(check):
    cases = {
        "port eth0 at 10.2.3.4": "port # at #.#.#.#",
        "": "",
        "a_1 \xe91x Up": "a_# \xe9# Up",
    }
    check(text.mask_numbers, "string", cases | {"x" * 50_000: "x" * 50_000})


def test_mask_numbers_matches_reference_regex_on_random_input(check):
    rng = random.Random(0)
    alphabet = f"aZ19 _$\\\n\xe9{EMOJI}"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(5000)]
    reference_regex = re.compile("[A-Za-z0-9]*[0-9][A-Za-z0-9]*")
    check(
        text.mask_numbers,
        "string",
        {msg: reference_regex.sub("#", msg) for msg in texts},
    )


def test_field_value_uses_first_matching_key(check):
    cases = {
        "user=a user=b": "a",
        "xuser=a  user=b=c": "b=c",
        "user= user=b": "",
        "\tuser=a": None,
    }
    check(lambda msg: text.field_value(msg, "user"), "string", cases)


def test_fingerprint_hashes_first_32_kib(check):
    prefix_hash = "94b0a80707ea5daee9093efe9d9433533c4ce482"
    cases = {
        b"abc": "a9993e364706816aba3e25717850c26c9cd0d89d",
        b"a" * 32768 + b"anything": prefix_hash,
    }
    check(lambda content: text.to_hex(files.fingerprint(content)), "binary", cases)


def test_time_arithmetic_ignores_session_time_zone(check):
    hour = timedelta(hours=1)
    just_before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    bucket_cases = {
        DST_GAP_TIME: datetime(2024, 3, 10, 2),
        just_before_epoch: datetime(1969, 12, 31, 23),
    }
    check(
        lambda t: times.time_bucket_start(times.time_bucket_index(t, hour), hour),
        "timestamp_ntz",
        bucket_cases,
    )
    utc_cases = {DST_GAP_TIME: datetime(2024, 3, 10, 8)}
    check(lambda t: times.to_utc(t, F.lit(-330)), "timestamp_ntz", utc_cases)

    epoch = times.timestamp(datetime(1970, 1, 1, 1, tzinfo=timezone(hour)))
    seconds_cases = {DST_GAP_TIME: 1_710_037_800, just_before_epoch: -1}
    check(lambda t: times.seconds_between(epoch, t), "timestamp_ntz", seconds_cases)


def test_day_label_round_trip(check):
    check(times.day_label, "date", {date(2024, 2, 29): "20240229", None: None})
    check(
        times.day_from_label,
        "string",
        {"20240229": date(2024, 2, 29), "20230229": None},
    )


@pytest.mark.parametrize(
    "wrong",
    [{"pattern": ""}, {"pattern": "*.GZ"}, {"days_to_keep": 0}, {"excluded": "nas"}],
)
def test_invalid_import_settings_are_rejected(wrong):
    with pytest.raises((ValueError, TypeError)):
        ImportSettings(**wrong)
