"""Recompression (Jeż): locally consistent parsing, so equal substrings share interior symbols.

Rounds alternate between replacing runs of one symbol and replacing left-right symbol pairs with new
symbols. A symbol's id is a hash of what it replaces, and its side (left or right) is derived from
that id. All tasks therefore agree on ids and sides without sharing a dictionary between rounds.

Whether a symbol is created also depends on its neighbours, so each symbol tracks its *context*: the
span of words read to create it. The same context always produces the same symbol.
"""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np

from logloom.llm.arrays import GOLDEN_RATIO_64, mix_hash, run_start_mask


class SymbolSequence(NamedTuple):
    """Symbol ids (``names``) and their contexts as half-open word ranges ``[start, stop)``."""

    names: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def compress_runs(symbols: SymbolSequence) -> SymbolSequence:
    """Replace each maximal run with one symbol.

    The context includes both neighbours, since they determine the run's boundaries.
    """
    symbol_ids, starts, stops = symbols
    run_starts = np.flatnonzero(run_start_mask(symbol_ids))
    run_stops = np.append(run_starts[1:], len(symbol_ids))
    return SymbolSequence(
        mix_hash(symbol_ids[run_starts], run_stops - run_starts),
        starts.take(run_starts - 1, mode="clip"),
        stops.take(run_stops, mode="clip"),
    )


def compress_pairs(symbols: SymbolSequence) -> SymbolSequence:
    """Merge each adjacent left-right pair of symbols into one symbol."""
    symbol_ids, starts, stops = symbols
    is_left = (symbol_ids & 1).astype(bool)
    is_second = np.append(False, is_left[:-1] & ~is_left[1:])
    first_indices = np.flatnonzero(~is_second)
    last_indices = np.append(first_indices[1:], len(symbol_ids)) - 1
    # An unpaired symbol's context includes the neighbour it could have paired with.
    return SymbolSequence(
        mix_hash(
            symbol_ids[first_indices] * GOLDEN_RATIO_64 + symbol_ids[last_indices]
        ),
        starts.take(first_indices - ~is_left[first_indices], mode="clip"),
        stops.take(last_indices + is_left[last_indices], mode="clip"),
    )


def compute_symbol_ranks(word_hashes: np.ndarray, context_words: int) -> np.ndarray:
    """Return, for each word, the highest rank among symbols whose context starts there.

    Only contexts of at most ``context_words`` words are considered. Ranks order symbols by round,
    then by id. Each rank depends only on the ``context_words`` words starting at that position, so
    ``word_hashes`` may contain multiple concatenated texts.
    """
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = SymbolSequence(word_hashes, positions, positions + 1)
    ranks = word_hashes >> 40
    for level in itertools.count(1):
        if len(symbols.names) < 2:
            break
        symbols = compress_runs(symbols) if level % 2 else compress_pairs(symbols)
        eligible = np.flatnonzero(symbols.stops - symbols.starts <= context_words)
        if not len(eligible):
            break
        np.maximum.at(
            ranks, symbols.starts[eligible], symbols.names[eligible] >> 40 | level << 24
        )
    return ranks


def find_window_anchors(
    word_hashes: np.ndarray, window_words: int, context_words: int
) -> np.ndarray:
    """Return each sliding window's anchor: the context start of its highest-ranked interior symbol.

    Identical windows have anchors at the same offset, and adjacent windows usually share an anchor.
    """
    # Pad both ends so that any context extending out of bounds exceeds the context length limit.
    padding = np.zeros(context_words + 1, np.uint64)
    padded = np.concatenate([padding, word_hashes, padding])
    ranks = compute_symbol_ranks(padded, context_words)[len(padding) : -len(padding)]

    window_max = ranks << 32 | np.arange(len(ranks), dtype=np.uint64)
    n_covered = 1
    n_candidates = window_words - context_words + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        window_max = np.maximum(window_max[:-step], window_max[step:])
        n_covered += step
    return (window_max & 0xFFFFFFFF).view(np.int64)
