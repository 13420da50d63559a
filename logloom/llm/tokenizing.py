"""Tokenize text with the ``tokenizers`` library, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from logloom.llm.arrays import to_binary_array, flatten_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The cache is rehashed for every batch of texts, so batches should be at least this large.
BATCH_BYTES = 12 * 1024 * 1024
CACHE_BYTES = 32 * 1024 * 1024
_PIECES_AT_ONCE = 256

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
_WORD_ENDINGS = " \n.,;:!?"
_MAY_END = bytes(chr(byte) in _WORD_ENDINGS for byte in range(256))
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_ALPHABET = [
    256 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)
]


class BroadcastTokenizer:
    """A tokenizer that is loaded once and broadcast, so executors do not need the file.

    Args:
        path: Tokenizer file. Defaults to `DEFAULT_TOKENIZER` in the ``TOKENIZER_DIR`` directory.

    Attributes:
        id_count: The highest token id plus one.
        id_type: The narrowest NumPy dtype that holds every token id.
    """

    def __init__(
        self, spark: SparkSession, path: str | os.PathLike | None = None
    ) -> None:
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        definition = path.read_text(encoding="utf-8")
        self.id_count = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array with offsets.

        No special tokens are added. Null text is treated as empty, and invalid UTF-8 is decoded
        as U+FFFD.
        """
        # Workers reuse broadcast values across tasks, so the encoder's cache persists too.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _CachingEncoder(
                worker_state["definition"], self.id_type
            )
        encoded = worker_state["encoder"].encode(texts)
        # Otherwise Arrow's pool retains freed hash tables (hundreds of MB) until the worker exits.
        pa.default_memory_pool().release_unused()
        return encoded


class _CachingEncoder:
    """Splits texts at the tokenizer's own boundaries and caches the token ids of each piece."""

    def __init__(self, definition: str, id_type: np.dtype) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._may_cut = _splits_at_word_boundaries(json.loads(definition))
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.from_numpy_dtype(id_type)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._pieces.nbytes + self._ids.nbytes > CACHE_BYTES:
            # Pieces are ordered by first use, so the frequent ones are in the older half.
            num_retained = (
                len(self._pieces) // 2 if self._pieces.nbytes < CACHE_BYTES else 0
            )
            self._pieces, self._ids = (
                self._pieces[:num_retained],
                self._ids[:num_retained],
            )

        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._may_cut:
            is_boundary[_find_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)

        num_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays(
            [self._pieces, to_binary_array(data, boundaries)]
        ).dictionary_encode()
        self._learn(dict_encoded.dictionary)
        ids = self._ids.take(dict_encoded.indices[num_cached:])
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _learn(self, pieces: pa.Array) -> None:
        """Tokenize and cache new pieces. ``pieces`` must start with those already cached."""
        id_chunks = [self._ids]
        for start in range(len(self._pieces), len(pieces), _PIECES_AT_ONCE):
            new_pieces = pieces[start : start + _PIECES_AT_ONCE].to_pylist()
            id_chunks.append(
                pa.array(list(map(self._ids_of, new_pieces)), self._ids.type)
            )
        self._pieces, self._ids = pieces, pa.concat_arrays(id_chunks)

    def _ids_of(self, piece: bytes) -> list[int]:
        text = piece.decode(errors="replace")
        if self._may_cut and _PLAIN_WORD.fullmatch(text):
            # A single word needs no pre-tokenization, which is most of the tokenizer's runtime.
            byte_level_text = piece.decode("latin-1").translate(_BYTE_ALPHABET)
            return [token.id for token in self._model.tokenize(byte_level_text)]
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _splits_at_word_boundaries(definition: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, which encodes words independently."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition["model"].get("dropout")
        and all(
            set(token["content"]).isdisjoint(_WORD_ENDINGS)
            and not (token["rstrip"] or _PLAIN_WORD.fullmatch(token["content"]))
            for token in definition.get("added_tokens", [])
        )
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return offsets of spaces and newlines after non-whitespace, and of punctuation after letters."""
    candidates = (
        np.flatnonzero(np.frombuffer(data[2:].tobytes().translate(_MAY_END), bool)) + 2
    )
    prev_bytes = data[candidates - 1]
    after_space = (prev_bytes <= ord(" ")) | (prev_bytes >= 0x80) & np.isin(
        data[candidates - 2], _WIDE_SPACE_BYTES
    )
    after_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
    return candidates[
        np.where(data[candidates] <= ord(" "), ~after_space, after_letter)
    ]
