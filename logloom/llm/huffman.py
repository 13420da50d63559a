"""Length-limited canonical Huffman codes with vectorized encoding and decoding."""

from __future__ import annotations

import numpy as np

from logloom.llm.arrays import counts_to_offsets, run_start_mask

# A code at a bit offset of up to seven must still fit in a single 32-bit load.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal code lengths of at most ``max_bits`` for the given symbol counts.

    Uses the package-merge algorithm of Larmore and Hirschberg. Unused symbols get length 0.
    """
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"{len(used_symbols)} symbols can't be given codes of up to {max_bits} bits"
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    weights = counts[used_symbols].astype(np.int64)

    leaf_flags, packages = [], weights[:0]
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        leaf_flags.append(order < len(weights))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_symbols) - 2, len(used_symbols))
    for is_leaf in reversed(leaf_flags):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_symbols[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalCode:
    """A Huffman code defined by its code lengths, with symbols ordered by length, then value."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self._longest = int(lengths.max(initial=1))
        symbols = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        entry_counts = 1 << (self._longest - lengths[symbols].astype(np.int64))

        self._left_aligned = np.zeros(len(lengths), np.uint64)
        first_entries = counts_to_offsets(entry_counts)[:-1].astype(np.uint64)
        self._left_aligned[symbols] = first_entries << (64 - self._longest)
        # Decode table indexed by lookahead bits: the symbol, with its length in the low five bits.
        self._table = np.repeat(
            (symbols << 5 | lengths[symbols]).astype(np.uint32), entry_counts
        )

    def encode(
        self, symbols: np.ndarray, skip_bits: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded bytes and the bit offset of each code.

        The output starts with ``skip_bits`` (0 to 7) zero bits and is packed most significant bit
        first. The last offset marks the end of the last code.
        """
        bit_offsets = counts_to_offsets(self.lengths[symbols]) + skip_bits
        starts = bit_offsets[:-1].view(np.uint64)
        # Sum the codes that start in the same 32-bit word; the low half spills into the next word.
        shifted_codes = self._left_aligned[symbols] >> (starts & 31)
        sums = np.add.reduceat(
            shifted_codes, np.flatnonzero(run_start_mask(starts >> 5))
        )
        words = np.zeros(len(sums) + 1, np.uint32)
        words[:-1] = sums >> 32
        words[1:] |= sums.astype(np.uint32)
        return (
            words.astype(">u4").view(np.uint8)[: (bit_offsets[-1] + 7) // 8],
            bit_offsets,
        )

    def decode(
        self, data: bytes, checkpoints: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode ``block_size`` symbols from each checkpoint bit offset, vectorized across blocks.

        Symbols decoded past the end of the data are arbitrary.
        """
        lookahead = np.ndarray(
            len(data) + 1, ">u4", data + bytes(4), strides=(1,)
        ).astype(np.uint32)
        bit_offsets = checkpoints.astype(np.int64)
        entries = np.empty((block_size, len(bit_offsets)), np.uint32)
        for row in entries:
            bits = lookahead.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            self._table.take(bits >> (32 - self._longest), out=row, mode="clip")
            bit_offsets += row & 31
        return entries.T.ravel() >> 5
