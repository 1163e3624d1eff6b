"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import random
from collections import Counter
from hashlib import sha256
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kgrank.llm import bpe
from kgrank.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode,
    encode,
    read_tokens,
    token_digests,
)
from tests.llm.corpus import EDGE_CASE_ROWS, read_sample_rows


def build_tiktoken_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("expected", **options).encode_ordinary


@pytest.fixture(scope="module")
def codec(tokens):
    return BytePairCodec(tokens)


@pytest.fixture(scope="module")
def expected_ids(tokens):
    return build_tiktoken_encoder(tokens)


@settings(database=None, deadline=None, derandomize=True)
@given(
    texts=st.lists(
        st.text(st.characters(max_codepoint=0x24F)) | st.text(" \n'sat1é世🙂\u2003")
    )
)
def test_arbitrary_texts_match_tiktoken_and_round_trip(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pieces_of_varying_length_match_tiktoken(codec, expected_ids):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aeinst", k=n))
        for n in (*range(1, 70), 511, 512, 513, 20_000)
    ]
    texts += ["a" * 30_001, "=" * 700, " " * 600 + "x", "<|endoftext|>"]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_pretokenization_matches_tiktoken_for_every_code_point(codec, expected_ids):
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    # The "'s" suffix is kept as one piece only after a letter, a number or whitespace.
    texts = [
        "'s".join(characters[i : i + 4096]) + "'s"
        for i in range(0, len(characters), 4096)
    ]
    for i in range(0, len(texts), 16):
        actual = codec.encode(pa.array(texts[i : i + 16])).to_numpy(
            zero_copy_only=False
        )
        assert all(map(np.array_equal, actual, map(expected_ids, texts[i : i + 16])))


def test_long_pieces_with_windows_misaligned_to_token_boundaries(codec, expected_ids):
    rng = random.Random(0)
    patterns = ("a", "ha", "-", "0", "ÃÂ", "世界")
    texts = [f"x {pattern * n}" for pattern in patterns for n in (255, 449, 3001)]
    texts += ["".join(rng.choice("-=*_.") * rng.randrange(200) for _ in range(120))]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


@pytest.mark.parametrize("seed", range(4))
def test_supports_ranks_out_of_merge_order(seed):
    rng = random.Random(seed)
    random_tokens = (
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(60)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *dict.fromkeys(random_tokens)]
    texts = [
        "".join(rng.choices("abc", k=rng.choice([3, 5, 9, 40, 600])))
        for _ in range(200)
    ]
    actual = BytePairCodec(tokens).encode(pa.array(texts)).to_pylist()
    assert actual == list(map(build_tiktoken_encoder(tokens), texts))


def test_merge_at_end_of_piece_cascades_to_earlier_windows(monkeypatch):
    monkeypatch.setattr(bpe, "_WINDOW_BYTES", 8)
    monkeypatch.setattr(bpe, "_OVERLAP_BYTES", 2)
    monkeypatch.setattr(bpe, "_BUCKET_WIDTHS", (8,))
    right_to_left_merges = [
        ascii_letters[i : i + 2].encode() for i in range(50, -1, -1)
    ]
    tokens = [*(bytes([byte]) for byte in range(256)), *right_to_left_merges]
    texts = [ascii_letters[:end] for end in range(1, 53)]
    actual = BytePairCodec(tokens).encode(pa.array(texts)).to_pylist()
    assert actual == list(map(build_tiktoken_encoder(tokens), texts))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_and_empty_tables_round_trip(documents, codec, rows):
    decoded = decode(encode(documents(rows), codec), codec).collect()
    expected = Counter((doc_id, (text or "").encode()) for doc_id, text in rows)
    assert Counter((doc_id, bytes(content)) for doc_id, content in decoded) == expected


def test_unknown_ids_decode_to_null(table, codec):
    rows = list(enumerate([None, [], [64], [64, None], [-1], [60_000]]))
    decoded = dict(
        decode(table(rows, "doc_id bigint, ids array<int>"), codec).collect()
    )
    assert decoded == {0: None, 1: b"", 2: b"a", 3: None, 4: None, 5: None}


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        read_tokens("ranks", str(tmp_path))


def test_query_digests_match_tiktoken(spark, medium_tables, expected_ids):
    expected = []
    for doc_id, text in read_sample_rows(medium_tables, "documents", "doc_id", "text"):
        ids = expected_ids(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(map(tuple, token_digests(spark, medium_tables).collect())) == sorted(
        expected
    )
