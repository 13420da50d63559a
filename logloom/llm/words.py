"""Vectorized tokenization of text batches into flat arrays, avoiding per-word Python loops."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from logloom.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    flatten_bytes,
    group_sums,
    mix_hash,
    counts_to_offsets,
    concat_ranges,
)

# Separator bytes for the two supported tokenization modes.
WHITESPACE = b"\t\n\v\f\r "
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

SPANS_TYPE = "array<struct<start: int, stop: int>>"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


class WordBatch:
    """A batch of tokenized texts, with words indexed across the batch. Null texts have no words.

    Attributes:
        data: The UTF-8 encoded texts, each followed by a line feed.
        text_offsets: The byte offset of each text in ``data``, followed by the last text's end.
        starts, stops: The start and end byte offsets of each word in ``data``.
        offsets: The index of each text's first word, followed by the total word count.
        counts: The number of words in each text.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        flat_bytes, offsets = flatten_bytes(texts)
        # The padding lets `hash_bytes` load eight bytes at any position.
        data = np.insert(flat_bytes, offsets[1:], ord("\n")).tobytes() + b" " * 8
        self.data = data.lower() if lower else data
        self.text_offsets = offsets + np.arange(len(offsets))
        self._edges = np.flatnonzero(
            np.diff(self.bytes_among(separators), prepend=True)
        )
        self.starts, self.stops = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def bytes_among(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that are in ``byte_set``."""
        return np.frombuffer(
            self.data.translate(bytes(b in byte_set for b in range(256))), bool
        )

    def count_bytes(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        positions = np.flatnonzero(self.bytes_among(byte_set))
        return np.diff(np.searchsorted(positions, self.text_offsets))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def take(self, word_indices: np.ndarray) -> pa.Array:
        """Return the given words as a binary array."""
        return to_binary_array(self.data, np.append(0, self._edges)).take(
            2 * word_indices + 1
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def hashes(self) -> np.ndarray:
        return self.hash_bytes(self.starts, self.stops)

    def hash_bytes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span of ``data`` by summing its mixed eight-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = stops - starts
        hashes = mix_hash(
            blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
        )

        long_spans = np.flatnonzero(lengths > 8)
        counts = (lengths[long_spans] - 1) >> 3
        span_indices = np.repeat(long_spans, counts)
        block_offsets = 8 * concat_ranges(1, counts)
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - block_offsets, 8)]
        block_hashes = mix_hash(
            blocks[starts[span_indices] + block_offsets] & masks, -block_offsets
        )
        hashes[long_spans] += group_sums(block_hashes, counts_to_offsets(counts))
        return hashes

    def without(self, drop_mask: np.ndarray) -> pa.Array:
        """Return the texts with only the masked words and their trailing separators removed."""
        run_starts, run_stops, text_indices = self._runs(drop_mask)
        line_feeds = self.text_offsets[1:] - 1
        starts = self.starts[run_starts]
        stops = np.minimum(
            np.append(self.starts, len(self.data))[run_stops], line_feeds[text_indices]
        )

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        keep_mask[line_feeds] = False
        removed_bytes = (
            np.bincount(text_indices, stops - starts, len(self.counts)).astype(np.int64)
            + 1
        )
        offsets = self.text_offsets - counts_to_offsets(removed_bytes)
        return to_binary_array(
            np.frombuffer(self.data, np.uint8)[keep_mask], offsets
        ).view(pa.large_string())

    def to_spans(self, mask: np.ndarray) -> pa.Array:
        """Return maximal runs of masked words as `SPANS_TYPE`, indexed from 0 within each text."""
        run_starts, run_stops, text_indices = self._runs(mask)
        bounds = [
            (bound - self.offsets[text_indices]).astype(np.int32)
            for bound in (run_starts, run_stops)
        ]
        offsets = counts_to_offsets(
            np.bincount(text_indices, minlength=len(self.counts))
        )
        spans = pa.StructArray.from_arrays(bounds, ["start", "stop"])
        return pa.ListArray.from_arrays(offsets, spans)

    def from_spans(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert `SPANS_TYPE` values to batch-wide start and stop word indices, skipping nulls."""
        base_offsets = np.repeat(
            self.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        flat = spans.flatten()
        return (
            base_offsets + flat.field("start").to_numpy(),
            base_offsets + flat.field("stop").to_numpy(),
        )

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, exclusive stop and text index of each run of masked words."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        run_starts = np.flatnonzero(mask & ~continues_run[:-1])
        return (
            run_starts,
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
            self.text_of(run_starts),
        )


class RollingHash:
    """A 64-bit Rabin-Karp rolling hash that hashes any run of words in constant time."""

    def __init__(self, word_hashes: np.ndarray) -> None:
        size = len(word_hashes)
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(size, GOLDEN_RATIO_64)), out=self._sums[1:]
        )
        self._unshift = np.cumprod(np.full(size + 1, _GOLDEN_RATIO_64_INVERSE))

    def of(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        sums = self._sums[starts + widths] - self._sums[starts]
        return mix_hash(sums * self._unshift[starts], widths)
