"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Each text is an L2-normalized sparse vector holding the square roots of its relative n-gram
frequencies. Its score is the sigmoid of that vector's dot product with the weights.

Updates follow McMahan et al., Ad click prediction, 2013. Shards of the examples are trained in
parallel from the same initial state. After each epoch their states are averaged per feature,
weighted by each shard's sum of squared gradients, as in Agarwal et al., A reliable effective
terascale linear learning system, 2014. Updates to a feature seen by only one shard are not diluted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgrank.llm.documents import SCHEMAS, is_held_out, texts
from kgrank.llm.text_arrays import (
    HASH_MULTIPLIER,
    Columns,
    to_binary_array,
    hash_values,
    hash_windows,
    map_texts,
    sizes_to_offsets,
    to_byte_buffer,
    sum_segments,
)
from kgrank.plans.checkpoints import Checkpoint, materialize
from kgrank.plans.joins import lookup
from kgrank.plans.ordering import tree_merge_top_k
from kgrank.session import rebind_to_session, clone_session
from kgrank.sources.files import publishing, read_manifest, write_manifest

# The driver and every task hold a copy of the model, so cap its size at 128 MiB.
_MAX_HASH_BITS = 24
_SLICE_BYTES = 2**20
_MIN_EXAMPLES_PER_SHARD = 128
_FEATURES_PER_BLOCK = 2**15
_CODEC = "zstd"
# Every epoch starts from a checkpoint, so earlier shuffle files would only waste disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_BLANK, _PUNCTUATION, _LETTER = range(3)
_BYTE_CLASSES = np.full(256, _LETTER, np.uint8)
_BYTE_CLASSES[list(whitespace.encode())] = _BLANK
_BYTE_CLASSES[list(punctuation.encode())] = _PUNCTUATION


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a third of the labels from training.

    Returns ``(doc_id, held_out, score, predicted)``.
    """
    docs = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = spark.read.schema(SCHEMAS["labels"]).parquet(f"{data_dir}/labels.parquet")
    held_out = is_held_out(3, fold=1)
    train_labels = labels.filter(~held_out).select(
        "doc_id", F.col("quality").alias("label")
    )
    scored = score_documents(docs, train_classifier(docs, train_labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


class SparseRows(NamedTuple):
    """A CSR matrix with one row per text. Row ``r`` spans entries ``bounds[r]:bounds[r + 1]``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class NgramHasher:
    """Hashes all n-grams of up to ``max_words`` words into ``2**bits`` features.

    Case is preserved and each run of ASCII punctuation is a separate word, because all-caps text
    and symbol sequences are among the strongest signals of low quality.
    """

    max_words: int = 2
    bits: int = 18

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 0 < self.bits <= _MAX_HASH_BITS:
            raise ValueError(
                f"N-grams need a word, and hashes between 1 and {_MAX_HASH_BITS} bits"
            )

    def vectors(self, strings: pa.Array) -> SparseRows:
        """Vectorize each text as an L2-normalized row, or an empty row if it has no words."""
        word_hashes, offsets = _word_hashes(strings)
        word_rows = np.repeat(np.arange(len(strings)), np.diff(offsets))
        keys = []
        for width in range(1, self.max_words + 1):
            ngrams = (
                hash_windows(word_hashes, width) * HASH_MULTIPLIER >> 64 - self.bits
            ).view(np.int64)
            start_rows = word_rows[: len(ngrams)]
            keys.append(
                (start_rows << self.bits | ngrams)[start_rows == word_rows[width - 1 :]]
            )
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows = unique_keys >> self.bits
        offsets = np.searchsorted(rows, np.arange(len(strings) + 1))
        freqs = counts / sum_segments(counts, offsets)[rows]
        return SparseRows(
            (unique_keys & 2**self.bits - 1).astype(np.int32), np.sqrt(freqs), offsets
        )


def _word_hashes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and each text's offset into those hashes."""
    data, offsets = to_byte_buffer(strings)
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = byte_classes[boundaries[:-1]] != _BLANK
    words = to_binary_array(data, boundaries).filter(is_word).dictionary_encode()
    hashes = hash_values(words.dictionary)[words.indices.to_numpy()]
    return hashes, sizes_to_offsets(is_word)[np.searchsorted(boundaries, offsets)]


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularized-leader optimizer with two accumulators per feature, ``z`` and ``n``.

    Attributes:
        alpha: Scales the per-feature learning rate ``alpha / (beta + sqrt(n))``, where ``n`` is the
            sum of squared gradients.
        l1: L1 regularization strength. A weight is exactly zero until the magnitude of ``z``, its
            adjusted gradient sum, exceeds this value.
        l2: L2 regularization strength, which shrinks all weights towards zero.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01

    def __post_init__(self) -> None:
        if min(self.alpha, self.beta) <= 0 or min(self.l1, self.l2) < 0:
            raise ValueError(
                "alpha and beta must be positive, and l1 and l2 must not be negative"
            )

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative regularized loss."""
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, y: float
    ) -> None:
        """Update the ``z`` and ``n`` rows of ``state`` in place for one example with label ``y``."""
        z, n = state[0][features], state[1][features]
        weights = self.weights(z, n)
        gradient = (_sigmoid((weights * values).sum()) - y) * values
        new_n = n + gradient**2
        state[0][features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1][features] = new_n


class Classifier(NamedTuple):
    """A trained model: the hasher, one weight per hashed feature, and the intercept."""

    hasher: NgramHasher
    weights: np.ndarray
    intercept: float


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    passes: int = 5,
    max_shards: int = 32,
    max_examples: int = 200_000,
) -> Classifier:
    """Train on the full text of the documents labeled 0 or 1 in ``labels (doc_id, label)``.

    Other label values, null ids and labels with no matching document are ignored. Multiple labels
    for an id are averaged, and duplicate examples count once. A null or empty text updates only the
    intercept. With no examples, all weights are zero. The update order depends only on the rows.

    Args:
        max_shards: Maximum number of parallel training tasks. Small datasets use fewer shards.
        max_examples: Maximum number of labeled ids to train on, sampled by a hash of the id.
    """
    examples = _shard_examples(docs, labels, hasher, max_shards, max_examples)
    state = np.zeros((2, 2**hasher.bits + 1))
    for _ in range(passes if examples.count else 0):
        state = _train_epoch(examples.rows, state, optimizer)
    examples.release()
    weights = optimizer.weights(*state)
    return Classifier(hasher, weights[:-1], float(weights[-1]))


def score_documents(docs: DataFrame, model: Classifier) -> DataFrame:
    """Return ``(doc_id, text_hash, score, predicted)`` for every row, without a shuffle.

    ``score`` is the probability of label 1, computed only from the untruncated text. ``predicted``
    is 1 when ``score >= 0.5``. A null or blank text is scored using only the intercept. Rows with a
    null or duplicate id are scored normally, and an empty input returns no rows.
    """

    def score_batch(strings: pa.Array) -> Columns:
        rows = model.hasher.vectors(strings)
        dot_products = sum_segments(
            model.weights[rows.features] * rows.values, rows.bounds
        )
        return [_sigmoid(model.intercept + dot_products)]

    scored = map_texts(texts(docs), score_batch, "score double", _SLICE_BYTES)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def save_classifier(spark: SparkSession, model: Classifier, path: str) -> None:
    """Save a model's settings and nonzero weights for scoring other corpora."""
    nonzero = np.flatnonzero(model.weights)
    weights = spark.createDataFrame(
        pa.table({"feature": nonzero, "weight": model.weights[nonzero]})
    )
    with publishing(spark, path) as staging_dir:
        weights.write.parquet(f"{staging_dir}/weights")
        write_manifest(
            spark,
            staging_dir,
            {"hasher": vars(model.hasher), "intercept": model.intercept},
        )


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load a model written by ``save_classifier``."""
    manifest = read_manifest(spark, path)
    nonzero = spark.read.parquet(f"{path}/weights").toArrow()
    hasher = NgramHasher(**manifest["hasher"])
    weights = np.zeros(2**hasher.bits)
    weights[nonzero["feature"].to_numpy()] = nonzero["weight"].to_numpy()
    return Classifier(hasher, weights, manifest["intercept"])


def _shard_examples(
    docs: DataFrame,
    labels: DataFrame,
    hasher: NgramHasher,
    max_shards: int,
    max_examples: int,
) -> Checkpoint:
    """Materialize ``(label, size, packed)`` with one partition per shard, in pseudorandom order."""

    def vectorize(strings: pa.Array) -> Columns:
        rows = hasher.vectors(strings)
        features, values = (np.split(array, rows.bounds[1:-1]) for array in rows[:2])
        return np.diff(rows.bounds), list(map(_compress_row, features, values))

    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("double")
    )
    valid_labels = typed_labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    train_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    )
    if train_labels.count > max_examples:
        train_labels = tree_merge_top_k(
            train_labels.rows, [], [F.xxhash64("doc_id"), "doc_id"], max_examples
        )
    n_shards = max(1, min(max_shards, train_labels.count // _MIN_EXAMPLES_PER_SHARD))

    doc_texts = texts(docs)
    labeled = lookup(
        doc_texts,
        train_labels.project("doc_id", "label"),
        ["doc_id"],
        keys_from=doc_texts,
    )
    keyed = labeled.select(
        F.xxhash64("doc_id", "text_hash").alias("lot"), "label", "text"
    )
    vectors = map_texts(
        keyed, vectorize, "size long, packed binary", _SLICE_BYTES
    ).distinct()
    spark = clone_session(docs.sparkSession, _SHUFFLE_CLEANUP_CONF)
    shard_id = F.pmod("lot", F.lit(n_shards)).cast("int")
    sharded = rebind_to_session(spark, vectors).repartitionById(n_shards, shard_id)
    return materialize(sharded.sortWithinPartitions("lot").drop("lot"))


def _compress_row(features: np.ndarray, values: np.ndarray) -> bytes:
    """Delta-encode and compress a sparse row. Deltas are small and most values are identical."""
    deltas = np.diff(features, prepend=0).astype(np.int32)
    return pa.compress(
        deltas.tobytes() + values.astype(np.float32).tobytes(), _CODEC, asbytes=True
    )


def _decompress_row(packed: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    deltas, values = np.frombuffer(
        pa.decompress(packed, 8 * size, _CODEC), np.int32
    ).reshape(2, size)
    return np.cumsum(deltas), values.view(np.float32)


def _train_epoch(
    examples: DataFrame, initial_state: np.ndarray, optimizer: FtrlOptimizer
) -> np.ndarray:
    """Train each shard for one epoch, then take a weighted average of the states by feature block."""
    intercept_index = initial_state.shape[1] - 1

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = initial_state.copy()
        for example in (row for batch in batches for row in batch.to_pylist()):
            features, values = _decompress_row(example["packed"], example["size"])
            with_intercept = np.append(features, intercept_index), np.append(
                values, 1.0
            )
            optimizer.learn(state, *with_intercept, example["label"])
        squared_grads = state[1] - initial_state[1]
        sums = np.vstack([squared_grads * state, squared_grads])
        for offset in range(0, len(squared_grads), _FEATURES_PER_BLOCK):
            if (block := sums[:, offset : offset + _FEATURES_PER_BLOCK]).any():
                yield pa.record_batch({"first": [offset], "sums": [block.tobytes()]})

    def sum_blocks(blocks: pa.Table) -> pa.Table:
        total = sum(map(np.frombuffer, sorted(blocks["sums"].to_pylist())))
        return pa.table({"first": blocks["first"][:1], "sums": [total.tobytes()]})

    schema = "first long, sums binary"
    averaged_state = initial_state.copy()
    totals = (
        examples.mapInArrow(train_shard, schema)
        .groupBy("first")
        .applyInArrow(sum_blocks, schema)
    )
    for offset, total in totals.collect():
        sums = np.frombuffer(total).reshape(3, -1)
        updated = np.flatnonzero(sums[2])
        averaged_state[:, offset + updated] = sums[:2, updated] / sums[2, updated]
    return averaged_state


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
