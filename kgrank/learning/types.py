"""Predict a subject's class from its outgoing and incoming predicates.

The naive Bayes model is stored as DataFrames, so neither its features nor its classes need to fit
in memory. Classes are indexed by descending size and scored in fixed-width blocks; a subject is
scored only against blocks in which at least one of its features was observed. A small enough model
is broadcast, which avoids shuffling scores regardless of the number of classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgrank.functions.terms import (
    STANDARD_VOCABULARY,
    Vocabulary,
    is_complete_triple,
    is_literal,
)
from kgrank.operators.triples import get_predicate_pairs
from kgrank.plans.checkpoints import SizedFrame, materialize
from kgrank.plans.joins import balanced_join, fits_broadcast, lookup
from kgrank.plans.ordering import add_row_numbers
from kgrank.session import get_broadcast_limit, run_concurrently
from kgrank.sources.files import publishing, write_report

CLASSES_PER_BLOCK = 40
# Each task scores subjects in chunks sized to produce roughly this many scores.
_MAX_SCORES_PER_BATCH = 2**16

# Evaluation uses a deterministic 20% holdout of the labeled subjects.


@dataclass(frozen=True)
class TypeModel:
    """Naive Bayes classifier with parameters stored in blocks of ``width`` classes.

    The score of class ``block * width + k`` is ``prior[k]`` plus ``unseen[k] + gain[k]`` for each
    of the subject's features.

    Attributes:
        classes: ``(class_id, class_term)``, where class 0 is the most frequent.
        blocks: ``(block, prior, unseen)``.
        evidence: ``(feature, block, gain)`` for each feature observed with a class in the block.
        n_features: The number of distinct features in ``evidence``.
    """

    classes: SizedFrame
    blocks: SizedFrame
    evidence: SizedFrame
    width: int
    n_features: int

    def predict(self, subjects: SizedFrame, features: DataFrame) -> DataFrame:
        """Add ``predicted_class`` to distinct subjects ``s``.

        Subjects with no known features fall back to the most frequent class.
        """
        subject_features = lookup(
            features, subjects.project("s"), ["s"], "semi", keys_from=features
        )
        top_classes = (
            self._best_in_place(subject_features)
            if self._fits_tasks()
            else self._best_by_join(subject_features)
        )
        predictions = subjects.rows.join(top_classes, "s", "left").fillna(
            {"class_id": 0}
        )
        decoded = lookup(predictions, self.classes, ["class_id"], "left")
        return decoded.select(
            *subjects.rows.columns, F.col("class_term").alias("predicted_class")
        )

    def _fits_tasks(self) -> bool:
        """Check whether the gains fit the broadcast limit in both sparse and dense form."""
        matrix_bytes = 8 * self.n_features * self._n_blocks * self.width
        limit = get_broadcast_limit(self.evidence.rows.sparkSession)
        return fits_broadcast(self.evidence) and 0 < matrix_bytes <= limit

    @property
    def _n_blocks(self) -> int:
        return -(-self.classes.count // self.width)

    def _arrays(self) -> tuple[np.ndarray, ...]:
        """Collect the model as NumPy arrays: sorted features, gains, priors and unseen scores."""

        def to_matrix(table: pa.Table, col_name: str) -> np.ndarray:
            values = table[col_name].combine_chunks().flatten()
            return values.to_numpy(zero_copy_only=False).reshape(-1, self.width)

        evidence = self.evidence.rows.toArrow()
        blocks = self.blocks.rows.toArrow()
        features, feature_idx = np.unique(
            evidence["feature"].to_numpy(), return_inverse=True
        )
        gains = np.zeros((len(features), self._n_blocks, self.width))
        gains[feature_idx, evidence["block"].to_numpy()] = to_matrix(evidence, "gain")
        # Padding slots and classes with no features get a -inf prior, so they are never predicted.
        prior = np.full(gains.shape[1:], -np.inf)
        unseen = np.zeros(gains.shape[1:])
        prior[blocks["block"].to_numpy()] = np.nan_to_num(
            to_matrix(blocks, "prior"), nan=-np.inf
        )
        unseen[blocks["block"].to_numpy()] = np.nan_to_num(to_matrix(blocks, "unseen"))
        return features, gains, prior, unseen

    def _best_in_place(self, subject_features: DataFrame) -> DataFrame:
        """Return ``(s, class_id)``, scoring subjects within each task using a broadcast model."""
        broadcast_model = subject_features.sparkSession.sparkContext.broadcast(
            self._arrays()
        )
        chunk_size = max(1, _MAX_SCORES_PER_BATCH // (self._n_blocks * self.width))

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            features, gains, prior, unseen = broadcast_model.value
            for batch in batches:
                feature_idx = np.searchsorted(
                    features, batch["known"].flatten().to_numpy()
                )
                lengths = batch["known"].value_lengths().to_numpy()
                offsets = np.cumsum(lengths) - lengths
                feature_counts = batch["n_features"].to_numpy()
                longest_first = np.argsort(-lengths)
                class_ids = np.zeros(len(batch), np.int64)
                for start in range(0, len(batch), chunk_size):
                    chunk = longest_first[start : start + chunk_size]
                    total_gain = gains[feature_idx[offsets[chunk]]]
                    for k in range(1, lengths[chunk[0]]):
                        active_rows = chunk[lengths[chunk] > k]
                        total_gain[: len(active_rows)] += gains[
                            feature_idx[offsets[active_rows] + k]
                        ]
                    scores = np.rint(
                        1e9
                        * (
                            prior
                            + feature_counts[chunk, None, None] * unseen
                            + total_gain
                        )
                    )
                    scores[~total_gain.any(axis=2)] = -np.inf
                    class_ids[chunk] = scores.reshape(len(chunk), -1).argmax(axis=1)
                yield pa.record_batch(
                    [batch["s"], pa.array(class_ids)], names=["s", "class_id"]
                )

        # Collect only features seen in training, so the model size bounds each subject's list.
        known_features = F.broadcast(
            self.evidence.rows.select(F.col("feature").alias("known")).distinct()
        )
        feature_lists = (
            subject_features.join(
                known_features, F.col("feature") == F.col("known"), "left"
            )
            .groupBy("s")
            .agg(
                F.count("*").alias("n_features"), F.collect_list("known").alias("known")
            )
        )
        return feature_lists.filter(F.size("known") > 0).mapInArrow(
            predict_batches, "s string, class_id long"
        )

    def _best_by_join(self, subject_features: DataFrame) -> DataFrame:
        """Return ``(s, class_id)`` using joins, which supports models of any size."""
        # Co-locate each subject's features so the wide rows are pre-aggregated before the shuffle.
        subject_features = materialize(
            subject_features.repartitionByRange(F.xxhash64("s"), "feature")
        ).rows
        feature_counts = materialize(
            subject_features.groupBy("s").agg(F.count("*").alias("n_features"))
        )
        slots = range(self.width)
        gains = balanced_join(subject_features, self.evidence, ["feature"]).groupBy(
            "s", "block"
        )
        gains = gains.agg(*(F.sum(F.col("gain")[k]).alias(f"gain{k}") for k in slots))

        # Round the scores so that summation order does not affect tie-breaking between classes.
        scores = [
            F.rint(
                1e9
                * (
                    F.col("prior")[k]
                    + F.col("n_features") * F.col("unseen")[k]
                    + F.col(f"gain{k}")
                )
            )
            for k in slots
        ]
        top_score = F.array_max("scores")
        top_class_id = (
            F.col("block") * self.width + F.array_position("scores", top_score) - 1
        )
        return (
            lookup(
                lookup(gains, feature_counts, ["s"], keys_from=subject_features),
                self.blocks,
                ["block"],
            )
            .select("s", "block", F.array(*scores).alias("scores"))
            .groupBy("s")
            .agg(
                F.min(F.struct(-top_score, top_class_id.alias("id")))["id"].alias(
                    "class_id"
                )
            )
        )


def predict_missing_types(
    triples: DataFrame, folder: str, vocabulary: Vocabulary = STANDARD_VOCABULARY
) -> DataFrame:
    """Return ``(s, is_test, predicted_class)`` for unlabeled and held-out subjects.

    A report comparing held-out accuracy with a majority-class baseline is written to ``folder``.
    """
    spark = triples.sparkSession
    is_held_out = F.crc32(F.col("s").cast("binary")) % 5 == 0
    has_class = F.bool_or(F.col("p") == vocabulary.type).alias("is_test")
    all_subjects = triples.filter(is_complete_triple()).groupBy("s").agg(has_class)
    labels, features, subjects = run_concurrently(
        spark,
        lambda: materialize(
            get_predicate_pairs(triples, vocabulary.type, "s", "class_term")
        ).rows,
        lambda: materialize(build_subject_features(triples, vocabulary)).rows,
        lambda: materialize(all_subjects.filter(~F.col("is_test") | is_held_out)),
    )
    model = train_type_model(labels.filter(~is_held_out), features)
    predictions = materialize(
        model.predict(subjects, features), n_test=F.count_if("is_test")
    )

    test_labels = labels.filter(is_held_out)
    n_test = predictions.metrics["n_test"]
    test_predictions = predictions.rows.filter(F.col("is_test")).select(
        "s", F.col("predicted_class").alias("class_term")
    )
    majority_class = F.broadcast(model.classes.rows.filter(F.col("class_id") == 0))
    n_correct, n_baseline_correct = run_concurrently(
        spark,
        test_labels.join(test_predictions, ["s", "class_term"]).count,
        test_labels.join(majority_class, "class_term").count,
    )
    metrics = {
        "Test subjects": n_test,
        "Test accuracy": n_correct / n_test if n_test else None,
        "Baseline accuracy": n_baseline_correct / n_test if n_test else None,
    }
    with publishing(spark, folder) as staging_dir:
        write_report(spark, staging_dir, metrics)
    return predictions.rows


def build_subject_features(
    triples: DataFrame, vocabulary: Vocabulary = STANDARD_VOCABULARY
) -> DataFrame:
    """Return distinct ``(s, feature)`` rows of hashed outgoing and incoming predicates.

    Type triples are excluded to avoid label leakage.
    """
    non_type_triples = triples.filter(is_complete_triple()).filter(
        F.col("p") != vocabulary.type
    )
    object_resource = F.when(is_literal("o"), None).otherwise(F.col("o"))
    edge_features = F.stack(
        F.lit(2),
        "s",
        F.xxhash64(F.lit("out"), "p"),
        object_resource,
        F.xxhash64(F.lit("in"), "p"),
    ).alias("s", "feature")
    return (
        non_type_triples.select(edge_features).filter(F.col("s").isNotNull()).distinct()
    )


def train_type_model(
    labels: DataFrame,
    features: DataFrame,
    smoothing: float = 0.05,
    width: int = CLASSES_PER_BLOCK,
) -> TypeModel:
    """Train a naive Bayes model on distinct ``(s, class_term)`` labels, with additive smoothing."""
    class_sizes = labels.groupBy("class_term").agg(F.count("*").alias("n_members"))
    classes = add_row_numbers(
        class_sizes, "class_id", order_by=[F.desc("n_members"), "class_term"]
    )
    encoded_labels = lookup(labels, classes, ["class_term"], keys_from=labels).select(
        "s", "class_id"
    )
    labeled_features = balanced_join(features, materialize(encoded_labels), ["s"])
    counts = materialize(labeled_features.groupBy("feature", "class_id").count()).rows
    n_features = counts.select("feature").distinct().count()
    width = max(1, min(width, classes.count))

    def pivot_to_blocks(
        df: DataFrame, keys: list[str], fill_value: Column, **values: Column
    ) -> SizedFrame:
        slot, arrays = F.col("class_id") % width, []
        for name, value in values.items():
            slots = [
                F.max(F.when(slot == k, value).otherwise(fill_value))
                for k in range(width)
            ]
            arrays.append(F.array(*slots).alias(name))
        block = F.floor(F.col("class_id") / width).alias("block")
        return materialize(df.groupBy(*keys, block).agg(*arrays))

    totals = counts.groupBy("class_id").agg(F.sum("count").alias("total"))
    unseen_log_prob = F.ln(smoothing / (F.col("total") + smoothing * n_features))
    class_stats = classes.rows.join(totals, "class_id")
    return TypeModel(
        classes=classes.project("class_id", "class_term"),
        blocks=pivot_to_blocks(
            class_stats,
            [],
            F.lit(None),
            prior=F.ln("n_members"),
            unseen=unseen_log_prob,
        ),
        evidence=pivot_to_blocks(
            counts, ["feature"], F.lit(0.0), gain=F.log1p(F.col("count") / smoothing)
        ),
        width=width,
        n_features=n_features,
    )
