"""Tests for PPM and word-frequency scoring against pure-Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from kgrank.llm.language_models import (
    count_words,
    language_model_scores,
    score_grams,
    score_ppm,
    score_words,
    train_ppm,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, read_sample_rows, tokenize

TRAINING_TEXTS = [
    "abracadabra",
    "One two three, one two",
    "a cab and a car",
    None,
    "w1x1 w22x2 w3x3",
]


def extract_ngrams(text, order):
    padded = (
        b"\xff" * order
        + "".join(f" {word}" for word in tokenize(text)).encode()
        + b"\xff"
    )
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def build_ppm_scorer(train_texts, order):
    context_counts = defaultdict(Counter)
    ngram_counts = Counter(
        ngram for text in train_texts for ngram in extract_ngrams(text, order)
    )
    for (context, symbol), n in ngram_counts.items():
        for backoff in range(order + 1):
            context_counts[context[backoff:]][symbol] += n

    def probability(context, symbol):
        excluded, escape_prob = set(), 1.0
        for backoff in range(order + 1):
            counts = {
                s: n
                for s, n in context_counts[context[backoff:]].items()
                if s not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * counts[symbol] / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        n * math.log10(probability(*ngram))
        for ngram, n in Counter(extract_ngrams(text, order)).items()
    )


def build_word_scorer(train_texts):
    counts = Counter(token for text in train_texts for token in [*tokenize(text), None])
    total = counts.total() + 0.1 * (len(counts) + 1)

    def score(text):
        freqs = [counts[token] for token in [*tokenize(text), None]]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 0.1) / total) for n in freqs),
        )

    return score


def assert_same_scores(actual, rows, scorer):
    def sort_pairs(pairs):
        return sorted(pairs, key=lambda pair: (str(pair[0]), pair[1]))

    expected = sort_pairs((doc_id, scorer(text)) for doc_id, text in rows)
    assert sort_pairs(actual) == [
        (doc_id, pytest.approx(value)) for doc_id, value in expected
    ]


@pytest.mark.parametrize("order, cached", [(0, 1000), (2, 0), (4, 3), (6, 1000)])
def test_ppm_scores_edge_case_rows_regardless_of_cache_size(documents, order, cached):
    model = train_ppm(documents(enumerate(TRAINING_TEXTS)), order)
    rows = [*EDGE_CASE_ROWS, (9, "abracadabra cab")]
    scores = (
        score_ppm(documents(rows), model, cached).select("doc_id", "score").collect()
    )
    assert_same_scores(
        map(tuple, scores), rows, build_ppm_scorer(TRAINING_TEXTS, order)
    )


def test_ppm_probabilities_sum_to_one_in_every_context(documents, table, as_if_huge):
    model = train_ppm(documents(enumerate(TRAINING_TEXTS)), order=2)
    contexts = [
        int.from_bytes(context, "big") for context in (b"ra", b"za", b"zz", b"\xff\xff")
    ]
    grams_df = table(
        [(c << 8 | symbol,) for c in contexts for symbol in range(256)], "gram bigint"
    )
    totals = Counter()
    for gram, score in score_grams(grams_df, model).collect():
        totals[gram >> 8] += 10**score
    assert totals == {context: pytest.approx(1.0) for context in contexts}


@pytest.mark.parametrize("cached", [0, 1000])
def test_word_model_scores_edge_case_rows_regardless_of_cache_size(
    documents, cached, either_size
):
    counts = count_words(documents(enumerate(TRAINING_TEXTS)))
    scores = score_words(
        documents(EDGE_CASE_ROWS), counts, cached_words=cached
    ).collect()
    assert_same_scores(
        [(row[0], row[2:]) for row in scores],
        EDGE_CASE_ROWS,
        build_word_scorer(TRAINING_TEXTS),
    )


def test_empty_tables(documents):
    empty_df = documents([])
    single_doc_df = documents([(1, "ab")])
    model = train_ppm(empty_df)
    counts = count_words(empty_df)
    assert score_ppm(single_doc_df, model).first().bits_per_byte == pytest.approx(8)
    assert tuple(score_words(single_doc_df, counts).first()[2:]) == (
        2,
        0,
        pytest.approx(0),
    )
    assert (
        score_ppm(empty_df, model).isEmpty() and score_words(empty_df, counts).isEmpty()
    )


def test_unseen_text_scores_better_than_shuffled_characters(documents, small_tables):
    rows = read_sample_rows(small_tables, "documents", "doc_id", "text")
    unseen = [text for _, text in rows[:20] if len(text) > 200]
    # Synthetic negative examples: copies deliberately corrupted by shuffling their characters.
    shuffled = ["".join(random.Random(0).sample(text, len(text))) for text in unseen]
    scored_df = score_ppm(
        documents(enumerate(unseen + shuffled)), train_ppm(documents(rows[20:]))
    )
    bits = [row.bits_per_byte for row in scored_df.orderBy("doc_id").collect()]
    assert all(
        original < corrupted for original, corrupted in zip(bits, bits[len(unseen) :])
    )


def test_query_excludes_held_out_split_from_training(spark, small_tables):
    texts = dict(read_sample_rows(small_tables, "documents", "doc_id", "text"))
    held_out = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 10 == 0}
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out]
    word_scorer = build_word_scorer(train_texts)
    ppm_scorer = build_ppm_scorer(train_texts, 4)
    rows = language_model_scores(spark, small_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert {row.doc_id for row in rows if row.held_out} == held_out
    assert {row.train_tokens for row in rows} == {
        sum(len(tokenize(t)) + 1 for t in train_texts)
    }
    for row in rows:
        expected = (*word_scorer(texts[row.doc_id]), ppm_scorer(texts[row.doc_id]))
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            expected
        )


def test_query_trains_on_long_and_duplicate_rows_and_preserves_edge_case_ids(
    spark, documents, tmp_path
):
    # Rows with a null id are never held out, so the long text is in the training set at least twice.
    rows = [*EDGE_CASE_ROWS, (None, LONG_TEXT), (None, LONG_TEXT)]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    train_texts = [
        text
        for doc_id, text in rows
        if doc_id is None or crc32(str(doc_id).encode()) % 10
    ]
    word_scorer = build_word_scorer(train_texts)
    ppm_scorer = build_ppm_scorer(train_texts, 4)
    results = language_model_scores(spark, str(tmp_path)).collect()
    actual = [
        (row.doc_id, (row.n_tokens, row.n_known, row.base_score, row.score))
        for row in results
    ]
    assert_same_scores(
        actual, rows, lambda text: (*word_scorer(text), ppm_scorer(text))
    )
    assert {row.train_tokens for row in results} == {
        sum(len(tokenize(t)) + 1 for t in train_texts)
    }
