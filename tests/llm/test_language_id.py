"""Tests for language ID: lattice sums against brute-force enumeration, and held-out accuracy."""

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kgrank.llm import language_id
from kgrank.llm.language_id import (
    PieceTrie,
    identify_languages,
    log_likelihoods,
    predicted_languages,
    train_language_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, read_sample_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
PIECES = [b"a", b"b", b"c", b"aa", b"ab", b"ba", b"bab", b"abab", b"cabc"]

# Synthetic sentences.
TRAINING_ROWS = [
    (1, "the weather is fine and the children are playing outside", "en"),
    (2, "das Wetter ist schön und die Kinder spielen draußen", "de"),
    (3, "今天天气很好孩子们在外面玩", "zh"),
    (4, "a text without a label", None),
    (None, None, "xx"),
    (5, "123", "xx"),
]


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def test_forward_backward_sums_over_all_segmentations():
    rng = random.Random(0)
    words = [bytes(rng.choices(b"aabbc", k=rng.randint(1, 12))) for _ in range(150)]
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    weights = np.arange(1, len(words) + 1)
    likelihoods, counts = [], np.zeros(len(PIECES))
    for word, weight in zip(words, weights):
        paths = [
            (path, piece_probs[path].prod()) for path in enumerate_segmentations(word)
        ]
        likelihoods.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            np.add.at(counts, path, weight * prob / likelihoods[-1])

    lattice = PieceTrie(PIECES).lattice(pa.array(words))
    assert lattice.log_likelihoods(np.log([piece_probs]))[0] == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(np.log(piece_probs), weights) == pytest.approx(
        counts
    )


def test_long_word_does_not_underflow():
    lattice = PieceTrie([b"a", b"aa"]).lattice(pa.array([b"a" * 20_000]))
    # Both pieces have the same log-probability per byte; the segmentation count is a Fibonacci number.
    log_n_segmentations = 20_001 * math.log((1 + math.sqrt(5)) / 2) - math.log(
        math.sqrt(5)
    )
    actual = lattice.log_likelihoods(np.array([[-5.0, -10.0]]))[0]
    assert actual == pytest.approx([log_n_segmentations - 5 * 20_000])


def test_blockwise_likelihoods_match_sequential_for_long_segments(monkeypatch):
    words = [b"ab" * 40 + b"cc" + b"a" * 77, b"c", b"a" * 64, b"aab" * 30 + b"cabc"]
    log_probs = np.log(np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), size=2))
    lattice = PieceTrie(PIECES).lattice(pa.array(words))
    sequential = np.array(lattice.log_likelihoods(log_probs))
    monkeypatch.setattr(language_id, "_BLOCK_BYTES", 3)
    assert len(lattice._bridge_long_segments(log_probs)[0].pieces) < 20
    assert np.array(lattice.log_likelihoods(log_probs)) == pytest.approx(sequential)


def test_scores_match_reference_forward_pass_and_ties_pick_first_language(
    documents, pieces
):
    tied_row = (9, TRAINING_ROWS[0][1], "en-twin")
    model = train_language_model(
        documents([tied_row, *TRAINING_ROWS], LABELLED_SCHEMA), pieces, iterations=1
    )
    piece_ids = dict(zip(pieces, range(len(pieces))))
    log_probs = model.with_background().log_probabilities

    def compute_word_likelihoods(word):
        alpha = [np.ones(len(log_probs))]
        for end in range(1, len(word) + 1):
            starts = (start for start in range(end) if word[start:end] in piece_ids)
            alpha.append(
                sum(
                    alpha[i] * np.exp(log_probs[:, piece_ids[word[i:end]]])
                    for i in starts
                )
            )
        return alpha[-1]

    texts = ["The children", "und  die", "ist fine", "zq", "孩子"]
    assert identify_languages(documents([(0, texts[0])]), model).first().fit is None
    model = model._replace(n_texts=[1000] * len(model.languages))
    results = (
        identify_languages(documents(enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, results):
        likelihoods = np.prod(
            [
                compute_word_likelihoods(f" {word}".encode())
                for word in text.lower().split()
            ],
            axis=0,
        )
        assert row.lang_pred == model.languages[likelihoods[:-1].argmax()]
        assert row.score == pytest.approx(
            likelihoods[:-1].max() / likelihoods[:-1].sum()
        )
        assert row.fit == pytest.approx(
            np.log(likelihoods[:-1].max() / likelihoods[-1]) / len(text.encode())
        )
    assert (results[0].lang_pred, round(results[0].score, 2)) == ("en", 0.5)


def test_training_likelihood_increases_each_iteration(documents, pieces):
    docs_df = documents(TRAINING_ROWS[:1], LABELLED_SCHEMA)
    text = pa.array([TRAINING_ROWS[0][1]])
    models = (train_language_model(docs_df, pieces, iterations=n) for n in range(3))
    first, second, third = (log_likelihoods(text, model)[0, 0] for model in models)
    assert first < second < third


def test_edge_case_rows_and_unseen_sentences(documents, pieces):
    model = train_language_model(documents(TRAINING_ROWS * 2, LABELLED_SCHEMA), pieces)
    assert model.languages == ["de", "en", "zh"]
    rows = [
        *EDGE_CASE_ROWS,
        (20, "THE CHILDREN ARE FINE"),
        (21, "die Kinder"),
        (22, "天气很好"),
    ]
    results = identify_languages(documents(rows), model).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {row.doc_id for row in results if row.lang_pred == "und"} == {
        1,
        2,
        3,
        8,
        None,
    }
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.33 < row.score <= 1
        for row in results
    )
    assert [row.lang_pred for row in results[-3:]] == ["en", "de", "zh"]


def test_empty_tables(documents, pieces):
    model = train_language_model(documents([], LABELLED_SCHEMA), pieces)
    assert identify_languages(documents([(1, "text")]), model).first()[2:] == (
        "und",
        0.0,
        None,
    )
    assert identify_languages(documents([]), model).isEmpty()


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_tables, tmp_path
):
    ids, texts, true_labels = zip(
        *read_sample_rows(medium_tables, "documents", "doc_id", "text", "lang")
    )
    held_out = {
        doc_id: lang
        for doc_id, lang in zip(ids, true_labels)
        if crc32(str(doc_id).encode()) % 5 == 0
    }
    labels = [
        "wrong" if doc_id in held_out else lang
        for doc_id, lang in zip(ids, true_labels)
    ]
    relabelled = pa.table({"doc_id": ids, "text": texts, "lang": labels})
    pq.write_table(relabelled, tmp_path / "documents.parquet")

    results = predicted_languages(spark, str(tmp_path)).collect()
    predicted = {row.doc_id: row.lang_pred for row in results if row.held_out}
    assert len(results) == len(ids) and predicted.keys() == held_out.keys()
    assert len(predicted.items() & held_out.items()) >= 0.98 * len(held_out)
