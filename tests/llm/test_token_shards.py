"""Tests for token shards: Huffman coding, the cached tokenizer, and the file round trip."""

from __future__ import annotations

import itertools
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logloom.llm import tokenizing
from logloom.llm.huffman import CanonicalCode, compute_code_lengths
from logloom.llm.token_shards import (
    ShardReader,
    ShardFormat,
    read_token_shards,
    write_token_shards,
)
from tests.helpers import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0\u1680\u2003\u205f\u3000", *"aZ9.,'[_éàíßɏ×日😀"]
FRAGMENTS += ["'s", "<|endoftext|>"]


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
@settings(deadline=None)
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits).tolist()
    candidates = itertools.product(range(1, max_bits + 1), repeat=len(counts))
    feasible = [
        candidate
        for candidate in candidates
        if sum(0.5**bits for bits in candidate) <= 1
    ]
    assert tuple(lengths) in feasible
    assert np.dot(lengths, counts) == np.dot(feasible, counts).min()


def test_codes_are_canonical():
    encoded, _ = CanonicalCode(np.uint8([3, 1, 0, 3, 2])).encode(np.array([1, 4, 0, 3]))
    assert encoded.tolist() == [0b0_10_110_11, 0b1_0000000]


def test_rejects_too_many_symbols_for_max_code_length():
    with pytest.raises(ValueError, match="9 symbols"):
        compute_code_lengths(np.ones(9, np.int64), 3)


@given(
    st.lists(st.integers(0, 39), min_size=1),
    st.sampled_from([6, 12, 20]),
    st.integers(0, 7),
)
@settings(deadline=None, max_examples=50)
def test_blocks_decode_independently(symbols, max_bits, skip_bits):
    code = CanonicalCode(compute_code_lengths(2 ** np.arange(40), max_bits))
    encoded, bit_offsets = code.encode(np.array(symbols), skip_bits)
    reversed_blocks = code.decode(
        encoded.tobytes(), bit_offsets[:-1:4][::-1], 4
    ).reshape(-1, 4)
    assert reversed_blocks[::-1].ravel()[: len(symbols)].tolist() == symbols


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5)
)
@settings(deadline=None, max_examples=300)
def test_cached_tokenizer_matches_uncached_ids(tokenizer, plain_ids, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokenizers_match_reference_when_cache_overflows(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 900)
    path = Path(os.environ["TOKENIZER_DIR"], name)
    broadcast_tokenizer = tokenizing.BroadcastTokenizer(spark, path)
    reference_tokenizer = Tokenizer.from_file(str(path))
    for seed in range(20):
        text = random_text(random.Random(seed), 30, vocabulary=90)
        expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert broadcast_tokenizer.encode(pa.array([text]))[0].tolist() == expected


def test_shard_round_trip_preserves_token_ids_and_order(
    spark, tokenizer, plain_ids, tmp_path
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 40_000),
        *(random_text(rng, rng.randrange(200)) for _ in range(150)),
    ]
    rows = list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    rows += rows[-2:]
    input_df = make_df(spark, "doc_id bigint, text string", [*rows, (None, "no id")])
    shard_format = ShardFormat(max_code_bits=12, block_ids=64, shard_bytes=20_000)
    write_token_shards(
        with_conflicting_columns(input_df, "ids", "start"),
        tmp_path,
        tokenizer,
        shard_format,
    )
    # Simulate an orphaned file left by a lost executor.
    (tmp_path / "shard-000000-0000-lost.tokens").write_bytes(bytes(100))

    actual = sorted(
        read_token_shards(spark, tmp_path, 7000).collect(), key=lambda row: row.start
    )
    expected = [(doc_id, [*plain_ids(text), 0]) for doc_id, text in sorted(rows)]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected
    end_offsets = list(itertools.accumulate(len(ids) for _, ids in expected))
    assert [row.start + row.n_tokens for row in actual] == end_offsets and actual[
        0
    ].start == 0

    manifest = spark.read.parquet(str(tmp_path / "manifest")).orderBy("start").collect()
    token_stream = [i for _, ids in expected for i in ids]
    second_shard = manifest[1]
    with pa.OSFile(str(tmp_path / second_shard.file)) as file:
        assert (
            ShardReader(file).ids(70, 200).tolist()
            == token_stream[second_shard.start :][70:200]
        )
    with pytest.raises(ValueError, match="Not a token shard"):
        ShardReader(pa.BufferReader((tmp_path / second_shard.file).read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        write_token_shards(input_df, tmp_path, tokenizer)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_shard_round_trip_handles_empty_corpus_and_empty_texts(
    spark, tokenizer, tmp_path, texts
):
    write_token_shards(make_documents_df(spark, texts), tmp_path, tokenizer)
    expected = [(n, n, 1, bytes(4)) for n in range(len(texts))]
    assert sorted(map(tuple, read_token_shards(spark, tmp_path).collect())) == expected
