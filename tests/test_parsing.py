"""Tests for log line parsing. The corrupted lines and non-standard formats are synthetic."""

from __future__ import annotations

import random
from datetime import datetime

from logloom.operators.dialects import recover_dialects
from logloom.operators.parsing import parse_messages, structured_data_params
from logloom.schemas import LOG_LINES
from tests import model
from tests.awkward import generate_corrupted_lines
from tests.helpers import assert_same_rows, make_df

EIGHT_AM = datetime(2024, 3, 1, 8)


def make_lines_df(spark, texts):
    return make_df(
        spark, LOG_LINES.schema, [("f", n, text) for n, text in enumerate(texts, 1)]
    )


def parse_texts(spark, texts, *parser_args) -> dict:
    parsed_df = parse_messages(make_lines_df(spark, texts), *parser_args or [2024])
    return {row.line: row[3:] for row in parsed_df.collect()}


def test_parses_rfc5424_and_rfc3164(spark):
    cases = {
        '<165>1 2024-03-01T08:00:00.5-05:30 gw1 vpn 12 7 [m@1 k="a\\]b"] up [ok]': (
            *(165, EIGHT_AM.replace(microsecond=500_000), -330),
            *("gw1", "vpn", "12", "7", "up [ok]", "rfc5424"),
        ),
        "<0>1 2024-03-01T08:00:00Z h - - - -": (
            0,
            EIGHT_AM,
            0,
            "h",
            None,
            None,
            None,
            "",
            "rfc5424",
        ),
        "<30>1 - - a - ID1 -  x ": (
            30,
            None,
            None,
            None,
            "a",
            None,
            "ID1",
            " x ",
            "rfc5424",
        ),
        "<38>Mar  1 08:00:00 h su[9]: in": (
            38,
            EIGHT_AM,
            0,
            "h",
            "su",
            "9",
            None,
            "in",
            "rfc3164",
        ),
        "<38>Mar 01 08:00:00 h su:": (
            38,
            EIGHT_AM,
            0,
            "h",
            "su",
            None,
            None,
            "",
            "rfc3164",
        ),
    }
    assert parse_texts(spark, cases) == cases


def test_malformed_lines_parse_as_unknown(spark):
    bad_timestamps = [
        "2023-02-29T08:00:00Z",
        "2024-03-01T24:00:00Z",
        "2024-03-01T08:00:60Z",
        "2023",
    ]
    bad_timestamps += [
        "2024-03-01T08:00:00+14:01",
        "2024-03-01T08:00:00.1234567Z",
        "0000-01-01T00:00:00Z",
    ]
    texts = [f"<30>1 {timestamp} h a - - - x" for timestamp in bad_timestamps]
    texts += [
        "",
        "junk",
        "<192>1 - h a - - -",
        "<30>1 -  h a - - -",
        "<30>1 - h a - - [a][b",
    ]
    texts += [
        "<38>Feb 30 08:00:00 h su: x",
        "<38>Mar 1 08:00:00 h su: x",
        "<38>Mar  1 08:00:00 h",
    ]
    assert parse_texts(spark, texts) == dict.fromkeys(texts, model.UNKNOWN)


def test_rfc3164_uses_assumed_year_and_utc_offset(spark):
    march_line = "<38>Mar  1 08:00:00 h su:"
    leap_day_line = "<38>Feb 29 08:00:00 h su:"
    parsed = parse_texts(spark, [march_line, leap_day_line], 2023, 60)
    assert parsed[march_line][1:3] == (EIGHT_AM.replace(year=2023), 60)
    assert parsed[leap_day_line] == model.UNKNOWN


def test_randomly_corrupted_lines_match_reference_parser(spark):
    texts = generate_corrupted_lines(random.Random(1), 30_000)
    assert parse_texts(spark, texts) == {text: model.parse(text) for text in texts}


def test_large_structured_data_does_not_overflow_stack(spark):
    text = '<30>1 - h a - - [a b="' + "\\]" * 100_000 + '"]' + "[c]" * 100_000 + " end"
    assert parse_texts(spark, [text])[text][-2:] == ("end", "rfc5424")
    assert (
        structured_data_params(make_lines_df(spark, [text])).first().param_value
        == "]" * 100_000
    )


def test_structured_data_preserves_positions_and_unescapes_values(spark):
    text = r'<30>1 - h a - - [x][bad  k="1"][m@1 k="a\]\"\\\n" k="" e="p=q r"] text [no k="v"]'
    params_df = structured_data_params(make_lines_df(spark, [text])).drop(
        "file_path", "line_no"
    )
    expected = [
        (3, 1, "m@1", "k", r'a]"\\n'),
        (3, 2, "m@1", "k", ""),
        (3, 3, "m@1", "e", "p=q r"),
    ]
    assert_same_rows(params_df, expected)


def test_recover_dialects_extracts_timestamp_host_and_text(spark):
    common_fields = ("gw1", "su", "9", "in")
    cases = {
        "2024-03-01T08:00:00Z gw1 su[9]: in": (
            "iso_time",
            None,
            EIGHT_AM,
            0,
            *common_fields,
        ),
        "<38>2024/03/01 08:00:00 -0530 gw1 su[9]: in": (
            "iso_time",
            38,
            EIGHT_AM,
            -330,
            *common_fields,
        ),
        "Mar  1 08:00:00 gw1 su[9]: in": (
            "bsd_time",
            None,
            EIGHT_AM,
            None,
            *common_fields,
        ),
        "<38>Mar 1 2024 08:00:00 gw1 su[9] in": (
            "bsd_time",
            38,
            EIGHT_AM,
            None,
            *common_fields,
        ),
        "1709280000.000 gw1 su[9]: in": (
            "epoch_time",
            None,
            EIGHT_AM,
            0,
            *common_fields,
        ),
        "<38>1 2024-03-01T08:00:00Z  gw1 su 9 - - in": (
            "loose_rfc5424",
            38,
            EIGHT_AM,
            0,
            *common_fields,
        ),
        "<999>2 2024-03-01T08:00:00Z gw1 su 9 - in": (
            "loose_rfc5424",
            None,
            EIGHT_AM,
            0,
            *common_fields,
        ),
        "<38>1 2024-02-30T08:00:00Z gw1 su 9 - - in": (
            "loose_rfc5424",
            38,
            None,
            0,
            *common_fields,
        ),
        "<38>1 2024 gw1 su 9 - [a] in": (
            "loose_rfc5424",
            38,
            None,
            None,
            *common_fields,
        ),
        "Mar  1 08:00:00 gw1 no tag": (
            "bsd_time",
            None,
            EIGHT_AM,
            None,
            "gw1",
            None,
            None,
            "no tag",
        ),
        "\0\0torn": ("bare_text", *[None] * 6, "torn"),
    }
    result_df = recover_dialects(make_lines_df(spark, cases), 2024).orderBy("line_no")
    assert result_df.drop("file_path", "line_no", "continues_line").collect() == list(
        cases.values()
    )


def test_indented_lines_are_continuations_of_previous_standard_line(
    spark, small_slices
):
    texts = [
        "  orphan",
        "<11>1 2024-03-01T08:00:00Z gw1 app - - - fault",
        "",
        *["  at f"] * 200,
    ]
    result_df = recover_dialects(make_lines_df(spark, texts), 2024)
    stack_frames = [("continuation", 2, EIGHT_AM, "gw1", "at f")] * 200
    expected = [("bare_text", None, None, None, "orphan"), *stack_frames]
    assert_same_rows(
        result_df.select("dialect", "continues_line", "local_ts", "host", "msg"),
        expected,
    )
