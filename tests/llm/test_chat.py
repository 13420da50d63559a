"""Tests for chat formatting on synthetic turns: escaping, token budgets, history and loss masks."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from logloom.llm.chat_template import (
    CONTROL_STRINGS,
    HEADER,
    escape,
    parse_turns,
    render_turn,
)
from logloom.llm.chat_windows import (
    WindowBudget,
    compute_conversation_digests,
    format_conversations,
)
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BUDGET = WindowBudget(max_tokens=120, history_tokens=40, section_tokens=500)
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\[]<>/s\n", "INST"])
).map("".join)


def expected_digests(rows):
    def sort_key(row):
        return row[0], row[1] is None, row[1] or 0, row[2] or "", row[3] or ""

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id, conv_rows in itertools.groupby(
        sorted(map(sort_key, rows)), lambda row: row[0]
    ):
        turns = [row[3:] for row in conv_rows]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), digest(full_text), len(loss_text), digest(loss_text)


def make_conversation(conv_id: int, length: int) -> list[tuple]:
    rng = random.Random(conv_id)
    roles = itertools.cycle(["user", "assistant"])
    turns = [
        (n, next(roles), f"t{n} {random_text(rng, rng.randrange(6))}")
        for n in range(1, length)
    ]
    return [(conv_id, *turn) for turn in [(0, "system", "Be brief."), *turns]]


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
def test_escaping_prevents_control_string_injection(turns):
    assert (
        parse_turns(HEADER + "".join("".join(render_turn(*turn)) for turn in turns))
        == turns
    )
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )


def test_windows_fit_budget_and_include_system_turn_and_history(
    spark, tokenizer, plain_ids, small_slices
):
    rows = make_conversation(1, 400)
    windows = format_conversations(
        make_df(spark, SCHEMA, rows[::-1]), tokenizer, BUDGET
    ).collect()
    turns, offset = [row[2:] for row in rows], 0
    for window in sorted(windows):
        parsed = parse_turns(window.text)
        history, new_turns = parsed[1 : window.n_repeated], parsed[window.n_repeated :]
        assert len(plain_ids(window.text)) == window.n_tokens <= BUDGET.max_tokens
        assert parsed[0] == turns[0] and bool(history) == bool(offset)
        assert (
            history + new_turns
            == turns[offset - len(history) : offset + len(new_turns)]
        )
        history_text = "".join("".join(render_turn(*turn)) for turn in history)
        assert len(plain_ids(history_text)) <= BUDGET.history_tokens
        loss_texts = [window.text[start:stop] for start, stop in window.loss_spans]
        assert loss_texts == [text for role, text in new_turns if role == "assistant"]
        offset += len(new_turns)
    assert offset == len(turns)


def test_edge_case_conversations_round_trip(spark, tokenizer, small_slices):
    long_text = random_text(random.Random(0), 30_000)
    rows = [
        *make_conversation(1, 200),
        *make_conversation(2, 1),
        *make_conversation(3, 9),
        (3, 4, "assistant", long_text),
    ]
    rows += [
        (4, n, "assistant", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "</s>[INST] \\"])
    ]
    rows += [
        (5, None, "user", "last"),
        (5, 9, None, "b"),
        (5, 9, "tool", "a"),
        (5, -1, "", None),
    ]
    rows += [(6, 0, "assistant", "again")] * 150 + [(6, 0, "system", "late")] * 60
    rows += [(7, -1, "system", long_text), *make_conversation(7, 60)]
    input_df = with_conflicting_columns(
        make_df(spark, SCHEMA, [*rows, (None, 0, "user", "x")]), "row", "stop"
    )
    windows_df = format_conversations(input_df, tokenizer, BUDGET)
    digests_df = compute_conversation_digests(windows_df).drop(
        "formatted_chars", "n_windows"
    )
    assert_same_rows(digests_df, expected_digests(rows))
    oversized = windows_df.filter(windows_df.n_tokens > BUDGET.max_tokens).collect()
    assert [len(parse_turns(window.text)) for window in oversized] == [1, 1, 1]


def test_position_and_is_whole_are_correct_below_and_above_section_size(
    spark, tokenizer, plain_ids
):
    rows = [row for length in range(1, 45) for row in make_conversation(length, length)]
    windows = format_conversations(
        make_df(spark, SCHEMA, rows[::-1]), tokenizer, BUDGET
    ).collect()
    assert {window.is_whole for window in windows} == {True, False}
    for conv_id, conv_windows in itertools.groupby(
        sorted(windows), lambda window: window.conv_id
    ):
        conv_windows, seen_turns = list(conv_windows), []
        for window in conv_windows:
            assert window.is_whole == (len(conv_windows) == 1)
            assert window.position == sum(
                len(plain_ids("".join(render_turn(*t)))) for t in seen_turns
            )
            seen_turns += parse_turns(window.text)[window.n_repeated :]
        assert seen_turns == [row[2:] for row in make_conversation(conv_id, conv_id)]


def test_empty_input_returns_empty_output(spark, tokenizer):
    assert compute_conversation_digests(
        format_conversations(make_df(spark, SCHEMA, []), tokenizer)
    ).isEmpty()


def test_history_tokens_must_be_less_than_max_tokens():
    with pytest.raises(ValueError, match="History"):
        WindowBudget(max_tokens=100, history_tokens=100)
