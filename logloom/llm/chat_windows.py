"""Format conversations as training examples that fit a token budget."""

from __future__ import annotations

import hashlib
import itertools
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.chat_template import (
    ASSISTANT,
    HEADER,
    SYSTEM,
    parse_turns,
    render_turn,
    unescape,
)
from logloom.llm.documents import map_rows, with_computed_columns
from logloom.llm.tokenizing import BATCH_BYTES, BroadcastTokenizer
from logloom.llm.words import SPANS_TYPE
from logloom.operators.ordered import OrderedRows
from logloom.sources.scratch import materialize

WINDOW_SCHEMA = f"""conv_id bigint, position bigint, n_tokens bigint, n_repeated int, text string,
    loss_spans {SPANS_TYPE}, is_whole boolean"""
DIGEST_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
    loss_sha256 string, formatted_chars bigint, n_windows bigint"""

_TURN_ORDER_COLUMNS = ["turn", "role", "text", "row"]
_MAX_TURN = (1 << 63) - 1
_MARKER_BYTES = len("".join(render_turn("", "")))


@dataclass(frozen=True)
class WindowBudget:
    """Token limits for splitting a conversation into training examples.

    Attributes:
        max_tokens: Maximum tokens per window, including markers and repeated turns.
        history_tokens: Maximum tokens of earlier turns that a window repeats as context.
        section_tokens: Conversations with more bytes than this are split into sections of this many
            tokens, which are formatted in parallel. Windows never cross a section boundary.
    """

    max_tokens: int = 2048
    history_tokens: int = 512
    section_tokens: int = 131_072

    def __post_init__(self) -> None:
        if not 0 <= self.history_tokens < self.max_tokens <= self.section_tokens:
            raise ValueError(
                "History must be shorter than a window, and that fit in a section"
            )


def format_conversations(
    turns_df: DataFrame,
    tokenizer: BroadcastTokenizer,
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows of whole turns.

    The output follows `WINDOW_SCHEMA`. Every turn is new in exactly one window, and ``position`` is
    the token offset of the window's first new turn within the conversation. The new turns are
    preceded by ``n_repeated`` context turns: the conversation's first system turn and the most
    recent history, budget permitting. ``loss_spans`` are the code point ranges of the new assistant
    texts, so no turn is trained on twice. A single turn that exceeds the budget gets its own
    untruncated window, with ``n_tokens`` above the limit. ``is_whole`` marks the only window of a
    conversation that is shorter than a section.

    A null text or role is treated as empty, and a null turn number sorts last. Ties on turn number
    are broken by role and text, and duplicate rows are preserved. Rows with a null ``conv_id`` and
    any extra columns are ignored. Empty input produces empty output.
    """
    turns_df = turns_df.dropna(subset="conv_id").selectExpr(
        "CAST(conv_id AS bigint)",
        f"coalesce(turn, {_MAX_TURN}) AS turn",
        "make_valid_utf8(coalesce(role, '')) AS role",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )
    total_bytes = F.sum(
        F.octet_length("role") + F.octet_length("text") + _MARKER_BYTES
    ).alias("size")
    long_convs_df = (
        turns_df.groupBy("conv_id")
        .agg(total_bytes)
        .filter(F.col("size") > budget.section_tokens)
    )
    long_convs_df = materialize(long_convs_df, "long-conversations")

    # A short conversation is a single section starting at 0, so its text is shuffled only once.
    short_turns_df = _with_token_counts(
        turns_df.join(long_convs_df, "conv_id", "left_anti"), tokenizer
    )
    short_turns_df = short_turns_df.selectExpr("*", "0L AS section", "0L AS position")
    sections_df = (
        _assign_sections(
            _with_token_counts(
                turns_df.join(long_convs_df, "conv_id", "semi"), tokenizer
            ),
            budget,
        )
        .unionByName(short_turns_df, allowMissingColumns=True)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", *_TURN_ORDER_COLUMNS, F.desc_nulls_last("position")
        )
        .drop("turn", "row")
    )
    split_into_windows = partial(
        _split_sections_into_windows, tokenizer=tokenizer, budget=budget
    )
    return map_rows(sections_df, split_into_windows, WINDOW_SCHEMA, "text")


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse formatted windows into `DIGEST_SCHEMA` rows for validation against the source data.

    ``turns_sha256`` hashes the role and text of each new turn, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text under the loss mask. ``is_whole``
    windows are processed without a shuffle. Hashing is sequential, so the windows of any other
    conversation are streamed through a single task, one at a time. ``windows`` is scanned twice
    and should be materialized.
    """
    partial_windows_df = windows.filter("NOT is_whole").repartition("conv_id")
    sorted_df = partial_windows_df.sortWithinPartitions("conv_id", "position")
    compute_digests = partial(
        map_rows, work=_digest_windows, schema=DIGEST_SCHEMA, bulk="text"
    )
    return compute_digests(windows.filter("is_whole")).union(compute_digests(sorted_df))


def _with_token_counts(turns_df: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    def count_tokens(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        rendered_turns = map(
            render_turn, batch["role"].to_pylist(), batch["text"].to_pylist()
        )
        return {
            "n_tokens": np.diff(
                tokenizer.encode(pa.array(map("".join, rendered_turns)))[1]
            )
        }

    return with_computed_columns(
        turns_df, "n_tokens bigint", count_tokens, BATCH_BYTES, role=F.col("role")
    )


def _assign_sections(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add each turn's token ``position`` and emit one row per ``section`` that needs the turn."""
    # The row ID is only a tiebreaker for otherwise identical rows; materializing keeps it stable.
    turns_df = materialize(
        turns_df.withColumn("row", F.monotonically_increasing_id()), "turns"
    )
    section_tokens = budget.section_tokens
    history_tokens = budget.history_tokens
    # Replicate turns near the end of a section into the next one, where they serve as history.
    section_ids = F.expr(
        f"sequence(position DIV {section_tokens}, (position + {history_tokens}) DIV {section_tokens})"
    )
    return (
        OrderedRows(turns_df, ["conv_id"], _TURN_ORDER_COLUMNS)
        .with_running_sum("stop", F.col("n_tokens"))
        .selectExpr(*turns_df.columns, "stop - n_tokens AS position")
        .withColumn("section", F.explode(section_ids))
        .unionByName(
            _replicate_system_turns(turns_df, section_tokens), allowMissingColumns=True
        )
    )


def _replicate_system_turns(turns_df: DataFrame, section_tokens: int) -> DataFrame:
    """Copy each long conversation's first system turn into every ``section`` after the first."""
    last_section = F.expr(f"sum(n_tokens) DIV {section_tokens}").alias("last_section")
    multi_section_df = (
        turns_df.groupBy("conv_id").agg(last_section).filter("last_section > 0")
    )
    return (
        turns_df.filter(F.col("role") == SYSTEM)
        .groupBy("conv_id")
        .agg(F.min(F.struct(*_TURN_ORDER_COLUMNS, "n_tokens")).alias("first"))
        .join(multi_section_df, "conv_id")
        .selectExpr(
            "conv_id", "first.*", "explode(sequence(1, last_section)) AS section"
        )
    )


def _split_sections_into_windows(
    rows: Iterable[dict], tokenizer: BroadcastTokenizer, budget: WindowBudget
) -> Iterator[dict]:
    header_tokens = len(tokenizer.encode(pa.array([HEADER]))[0])
    for (_, section), section_rows in itertools.groupby(
        rows, itemgetter("conv_id", "section")
    ):
        # system_stop is the number of the section's turns up to and including the system turn.
        turns, system_turn, system_stop = [], None, 0
        for row in section_rows:
            turns += [row] if row["position"] is not None else []
            if system_turn is None and row["role"] == SYSTEM:
                system_turn, system_stop = row, len(turns)

        first_position = turns[0]["position"] if turns else 0
        offsets = list(
            itertools.accumulate((t["n_tokens"] for t in turns), initial=first_position)
        )
        start = bisect_left(offsets, section * budget.section_tokens)
        while start < len(turns):
            remaining = budget.max_tokens - header_tokens - turns[start]["n_tokens"]
            repeat_system = (
                system_turn is not None
                and system_stop <= start
                and system_turn["n_tokens"] <= remaining
            )
            remaining -= system_turn["n_tokens"] if repeat_system else 0
            min_history_offset = offsets[start] - min(budget.history_tokens, remaining)
            history_start = bisect_left(
                offsets, min_history_offset, system_stop if repeat_system else 0, start
            )
            remaining -= offsets[start] - offsets[history_start]
            stop = max(
                bisect_right(offsets, offsets[start + 1] + remaining) - 1, start + 1
            )
            # Defer a trailing prompt to the next window to keep it with its reply.
            if start + 1 < stop < len(turns) and turns[stop]["role"] == ASSISTANT:
                stop -= 1
            context_turns = [system_turn] * repeat_system + turns[history_start:start]
            is_whole = (
                offsets[start] == 0
                and stop == len(turns)
                and offsets[-1] < budget.section_tokens
            )
            metadata = {"position": offsets[start], "is_whole": is_whole}
            yield _build_window(
                context_turns, turns[start:stop], header_tokens
            ) | metadata
            start = stop


def _build_window(
    context_turns: list[dict], new_turns: list[dict], header_tokens: int
) -> dict:
    text, loss_spans = HEADER, []
    for index, turn in enumerate(context_turns + new_turns):
        opening, content, closing = render_turn(turn["role"], turn["text"])
        if turn["role"] == ASSISTANT and index >= len(context_turns):
            start = len(text) + len(opening)
            loss_spans.append({"start": start, "stop": start + len(content)})
        text += opening + content + closing
    return {
        "conv_id": new_turns[0]["conv_id"],
        "n_tokens": header_tokens
        + sum(turn["n_tokens"] for turn in context_turns + new_turns),
        "n_repeated": len(context_turns),
        "text": text,
        "loss_spans": loss_spans,
    }


def _digest_windows(windows: Iterable[dict]) -> Iterator[dict]:
    for conv_id, conv_windows in itertools.groupby(windows, itemgetter("conv_id")):
        totals = dict.fromkeys(
            ["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0
        )
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        for window in conv_windows:
            totals["n_windows"] += 1
            totals["formatted_chars"] += len(window["text"])
            for role, text in parse_turns(window["text"])[window["n_repeated"] :]:
                totals["n_turns"] += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in window["loss_spans"]:
                loss_text = unescape(window["text"][span["start"] : span["stop"]])
                totals["loss_chars"] += len(loss_text)
                loss_hash.update(loss_text.encode())
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield {"conv_id": conv_id} | totals | digests
