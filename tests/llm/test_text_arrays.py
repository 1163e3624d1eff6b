"""Test array-based word splitting, batch slicing and hash tables."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kgrank.llm.text_arrays import (
    KeyHashTable,
    collect_most_frequent,
    sum_segments,
    slice_batches,
    split_words,
)
from tests.llm.corpus import tokenize


@settings(database=None, deadline=None)
@given(st.lists(st.text(" \t\n\v\f\r\x1c\x85\xa0aZÉ世")))
def test_split_words_matches_regex_tokenizer(texts):
    words = split_words(pa.array(["sliced away", *texts], pa.string())[1:])
    expected = [tokenize(text) for text in texts]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert words.array().to_pylist() == [
        f" {word}".encode() for row in expected for word in row
    ]


def test_hash_table_finds_only_inserted_keys():
    keys = np.unique(np.random.default_rng(0).integers(-(2**63), 2**63, 200_000))
    present = keys[::2].copy()
    absent = keys[1::2].copy()
    table = KeyHashTable(present)
    assert table.find(present).tolist() == list(range(len(present)))
    assert (
        set(table.find(absent))
        == set(KeyHashTable(keys[:0]).find(np.arange(9)))
        == {-1}
    )


def test_slice_batches_keeps_all_texts_intact():
    texts = ["", "abc", "x" * 50, "", "de", "fghijklmn", "o"]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], 10)
    ]
    assert slices == [["", "abc", "x" * 50], ["", "de", "fghijklmn"], ["o"]]


def test_empty_segments_sum_to_zero():
    assert sum_segments(
        np.array([1.0, 2, 4]), np.array([0, 0, 2, 2, 3, 3])
    ).tolist() == [0, 3, 0, 4, 0]


def test_collect_most_frequent_respects_limit(table):
    counts = table([(1, 100), (2, 50), (3, 7), (4, 7), (5, 1)], "key bigint, n bigint")
    top_keys = [
        sorted(collect_most_frequent(counts, limit)["key"].to_pylist())
        for limit in (0, 3, 4, 5)
    ]
    assert top_keys == [[], [1, 2], [1, 2, 3, 4], [1, 2, 3, 4, 5]]
