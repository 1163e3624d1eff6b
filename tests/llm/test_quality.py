"""Test the quality classifier against reference feature hashing and FTRL, and on held-out labels."""

import math
import random
import re
from collections import Counter, defaultdict
from string import punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kgrank.llm import quality
from kgrank.llm.quality import (
    Classifier,
    FtrlOptimizer,
    NgramHasher,
    score_documents,
    train_classifier,
)
from kgrank.llm.text_arrays import HASH_MULTIPLIER
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, random_words, read_sample_rows

LABELS_SCHEMA = "doc_id bigint, label int"
SMALL_HASHER = NgramHasher(max_words=3, bits=12)


def reference_feature_vector(text, hasher):
    punct = re.escape(punctuation)
    words = re.findall(rf"[{punct}]+|[^{punct}\x20\x09-\x0D]+", text or "")
    hashes = [xxh3_64_intdigest(word.encode()) for word in words]
    counts = Counter()
    for start in range(len(words)):
        ngram_hash = 0
        for word_hash in hashes[start : start + hasher.max_words]:
            ngram_hash = (ngram_hash + word_hash) * int(HASH_MULTIPLIER) % 2**64
            counts[ngram_hash >> (64 - hasher.bits)] += 1
    total = counts.total()
    return {feature: math.sqrt(n / total) for feature, n in counts.items()}


def reference_ftrl_weight(z, n, optimizer):
    if abs(z) <= optimizer.l1:
        return 0.0
    return -(z - math.copysign(optimizer.l1, z)) / (
        (optimizer.beta + math.sqrt(n)) / optimizer.alpha + optimizer.l2
    )


def reference_ftrl_pass(state, examples, optimizer):
    """Run one pass of FTRL-Proximal (McMahan et al., Algorithm 1) using scalar updates."""
    state = defaultdict(lambda: (0.0, 0.0), state)
    for vector, label in examples:
        weights = {i: reference_ftrl_weight(*state[i], optimizer) for i in vector}
        probability = 1 / (
            1 + math.exp(-sum(weights[i] * x for i, x in vector.items()))
        )
        for i, x in vector.items():
            (z, n), g = state[i], (probability - label) * x
            sigma = (math.sqrt(n + g * g) - math.sqrt(n)) / optimizer.alpha
            state[i] = z + g - sigma * weights[i], n + g * g
    return state


def make_synthetic_corpus(size):
    """Return synthetic rows and labels. Every fourth text is low quality, with symbols between words."""
    rng = random.Random(size)
    rows = [
        (n, (" " if n % 4 else "$$$ ").join(random_words(rng, 12, 60)))
        for n in range(size)
    ]
    return rows, [(n, int(n % 4 > 0)) for n in range(size)]


@pytest.mark.parametrize("hasher", [NgramHasher(), SMALL_HASHER, NgramHasher(1, 1)])
def test_feature_vectors_match_reference(hasher):
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + ["a", "b!", "!?c", ""]
    vectors = hasher.vectors(pa.array(["skipped", *texts]).slice(1))
    for text, start, end in zip(texts, vectors.bounds, vectors.bounds[1:]):
        actual = dict(
            zip(
                vectors.features[start:end].tolist(), vectors.values[start:end].tolist()
            )
        )
        assert_rows(actual.items(), reference_feature_vector(text, hasher).items())
    assert hasher.vectors(pa.array(["", ""])).bounds.tolist() == [0, 0, 0]


@pytest.mark.parametrize("n_shards", [1, 3])
def test_training_matches_reference_ftrl_with_parameter_mixing(documents, n_shards):
    (rows, labels), optimizer = make_synthetic_corpus(400), FtrlOptimizer(l1=0.05)
    docs = documents(rows).repartition(5)
    model = train_classifier(
        docs, documents(labels, LABELS_SCHEMA), SMALL_HASHER, optimizer, 2, n_shards
    )

    shards = defaultdict(list)
    for row_hash, n in sorted(
        docs.select(F.xxhash64("doc_id", F.xxhash64("text")), "doc_id").collect()
    ):
        vector = {
            i: float(np.float32(x))
            for i, x in reference_feature_vector(rows[n][1], SMALL_HASHER).items()
        }
        shards[row_hash % n_shards].append(
            ({**vector, 2**SMALL_HASHER.bits: 1.0}, labels[n][1])
        )
    state = dict.fromkeys(range(2**SMALL_HASHER.bits + 1), (0.0, 0.0))
    for _ in range(2):
        shard_states = [
            reference_ftrl_pass(state, shard, optimizer) for shard in shards.values()
        ]
        for i, (_, n) in state.items():
            if sum(mixing_weights := [s[i][1] - n for s in shard_states]):
                state[i] = tuple(
                    np.average(
                        [s[i] for s in shard_states], axis=0, weights=mixing_weights
                    )
                )
    expected = [reference_ftrl_weight(z, n, optimizer) for z, n in state.values()]
    assert [*model.weights, model.intercept] == pytest.approx(expected, abs=1e-9)
    assert (
        0 < np.count_nonzero(model.weights) < sum(n > 0 for _, n in state.values()) - 1
    )


def test_scores_match_sparse_dot_products_on_edge_case_rows(documents):
    model = Classifier(
        SMALL_HASHER, np.random.default_rng(0).normal(size=2**SMALL_HASHER.bits), -0.25
    )
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        margin = -0.25 + sum(
            model.weights[i] * x
            for i, x in reference_feature_vector(text, SMALL_HASHER).items()
        )
        expected.append((doc_id, 1 / (1 + math.exp(-margin)), int(margin >= 0)))
    scored_df = score_documents(documents(EDGE_CASE_ROWS), model)
    assert_rows(scored_df.select("doc_id", "score", "predicted"), expected)


def test_training_ignores_invalid_labels_and_duplicate_rows(documents, either_size):
    valid_labels = [(1, 0), (2, 0), (4, 1), (6, 1), (8, 0), (2**62, 1)]
    dirty_labels = [
        *valid_labels,
        *valid_labels,
        (None, 1),
        (5, None),
        (-7, 2),
        (99, 0),
    ]
    distinct_rows = list(dict.fromkeys(EDGE_CASE_ROWS))
    baseline = train_classifier(
        documents(distinct_rows),
        documents(valid_labels, LABELS_SCHEMA),
        SMALL_HASHER,
        passes=1,
    )
    model = train_classifier(
        documents(EDGE_CASE_ROWS),
        documents(dirty_labels, LABELS_SCHEMA),
        SMALL_HASHER,
        passes=1,
    )
    assert model.weights.any() and model.weights == pytest.approx(baseline.weights)


@pytest.mark.parametrize("labels", [[], [(1, 0), (1, 1)]], ids=["none", "tied"])
def test_missing_or_conflicting_labels_give_neutral_scores_and_positive_predictions(
    documents, labels
):
    docs = documents([(1, "some text"), (2, None)])
    model = train_classifier(
        docs, documents(labels, LABELS_SCHEMA), SMALL_HASHER, passes=1
    )
    assert_rows(
        score_documents(docs, model).select("score", "predicted"), [(0.5, 1)] * 2
    )
    assert score_documents(documents([]), model).count() == 0


def test_training_respects_max_examples_and_saved_model_round_trips(
    spark, documents, tmp_path
):
    docs = documents([(n, f"word{n}") for n in range(50)])
    labels = documents([(n, n % 2) for n in range(50)], LABELS_SCHEMA)
    model = train_classifier(docs, labels, passes=1, max_examples=7)
    assert np.count_nonzero(model.weights) == 7

    quality.save_classifier(spark, model, str(tmp_path / "model"))
    loaded = quality.load_classifier(spark, str(tmp_path / "model"))
    assert (loaded.hasher, loaded.intercept) == (model.hasher, model.intercept)
    assert np.array_equal(loaded.weights, model.weights)


@pytest.mark.slow
def test_held_out_recall_meets_per_class_thresholds(spark, medium_tables):
    scored = {
        row.doc_id: row
        for row in quality.quality_scores(spark, medium_tables).collect()
    }
    assert len(scored) == len(read_sample_rows(medium_tables, "documents", "doc_id"))
    assert all(row.held_out == (crc32(b"%d" % n) % 3 == 1) for n, row in scored.items())
    labels = read_sample_rows(medium_tables, "labels", "doc_id", "quality")
    for label in (0, 1):
        predictions = [
            scored[n].predicted for n, y in labels if y == label and scored[n].held_out
        ]
        assert predictions.count(label) >= (0.8, 0.97)[label] * len(predictions) > 0
