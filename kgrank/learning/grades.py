"""Predict human importance grades for triples from graph structure.

The model is a linear regression on a few structural features, plus a per-predicate offset that is
shrunk towards zero for predicates with few ratings. It is fitted in closed form from per-predicate
sufficient statistics, aggregated in a single pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgrank.functions.numeric import weighted_sum
from kgrank.functions.terms import POSITIONS, is_literal
from kgrank.operators.graph import build_graph
from kgrank.operators.triples import with_copies
from kgrank.plans.checkpoints import SizedFrame, materialize, measure, stage
from kgrank.plans.joins import prefilter_for_join, with_join_hint, lookup
from kgrank.sources.files import publishing, read_manifest, write_manifest, write_report

LOWEST_GRADE, HIGHEST_GRADE = 0, 3

FEATURES = (
    "constant",
    "subject_degree",
    "predicate_degree",
    "object_degree",
    "object_degree_squared",
    "object_is_literal",
    "object_is_blank",
    "repetition",
)


@dataclass(frozen=True)
class GradeModel:
    """Linear model with feature weights, ``(p, p_offset)`` offsets and the mean training grade."""

    weights: dict[str, float]
    offsets: SizedFrame
    mean_grade: float

    def predict(self, features: DataFrame) -> DataFrame:
        """Add a ``predicted_grade`` column to the output of ``build_triple_features``."""
        grade = (
            self.mean_grade
            + weighted_sum(self.weights)
            + F.coalesce("p_offset", F.lit(0.0))
        )
        clamped = F.greatest(F.lit(LOWEST_GRADE), F.least(F.lit(HIGHEST_GRADE), grade))
        joined = lookup(features, self.offsets, ["p"], "left", keys_from=features)
        return joined.select(*features.columns, clamped.alias("predicted_grade"))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.offsets.rows.write.parquet(f"{path}/offsets")
        manifest = {"weights": self.weights, "mean_grade": self.mean_grade}
        write_manifest(self.offsets.rows.sparkSession, path, manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GradeModel:
        """Load a saved model."""
        offsets = spark.read.schema("p string, p_offset double").parquet(
            f"{path}/offsets"
        )
        return cls(offsets=measure(offsets), **read_manifest(spark, path))


def train_and_predict_grades(
    triples: DataFrame, ratings: DataFrame, output_dir: str
) -> DataFrame:
    """Train on ratings not marked ``held_out`` and predict a grade for each graph or rated triple.

    The model is published to ``output_dir``, along with a report comparing its RMSE on the held-out
    ratings with a baseline that always predicts the mean.
    """
    features = build_triple_features(triples, ratings)
    rating_counts = materialize(
        ratings.filter(F.col("grade").isNotNull())
        .groupBy(*POSITIONS, "held_out", "grade")
        .count()
    )
    labeled = prefilter_for_join(features, rating_counts, POSITIONS).join(
        with_join_hint(rating_counts), list(POSITIONS)
    )
    labeled = materialize(labeled.drop("s", "o")).rows
    model = train_grade_model(labeled.filter(~F.col("held_out")))
    metrics = model.predict(labeled.filter(F.col("held_out"))).select(
        F.coalesce(F.sum("count"), F.lit(0)).alias("Test ratings"),
        _rmse(F.col("predicted_grade")).alias("Test RMSE"),
        _rmse(F.lit(model.mean_grade)).alias("Baseline RMSE"),
    )
    with publishing(triples.sparkSession, output_dir) as staging_dir:
        model.save(staging_dir)
        write_report(triples.sparkSession, staging_dir, metrics.first().asDict())
    return model.predict(features).select(*POSITIONS, "predicted_grade")


def build_triple_features(triples: DataFrame, extra_triples: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for the distinct triples of both inputs.

    Only ``triples`` contributes to the degrees and repetition counts.
    """
    triple_counts = with_copies(triples).select(*POSITIONS, "copies")
    graph = build_graph(
        triple_counts.union(extra_triples.select(*POSITIONS, F.lit(0).cast("long")))
    )
    decoded = graph.decode(graph.triples, graph.terms.project("id", "term", "degree"))
    features = decoded.select(
        *POSITIONS,
        F.lit(1.0).alias("constant"),
        F.log1p("s_id_degree").alias("subject_degree"),
        F.log1p("p_id_degree").alias("predicate_degree"),
        F.log1p("o_id_degree").alias("object_degree"),
        F.pow(F.log1p("o_id_degree"), 2).alias("object_degree_squared"),
        is_literal("o").cast("double").alias("object_is_literal"),
        F.col("o").startswith("_:").cast("double").alias("object_is_blank"),
        F.log1p("copies").alias("repetition"),
    )
    return stage(features).rows


def train_grade_model(
    train_df: DataFrame, shrinkage: float = 2.0, ridge: float = 1.0
) -> GradeModel:
    """Fit the model on feature rows labeled with ``grade`` and weighted by the rating ``count``.

    ``shrinkage`` is a pseudo-count that regularizes each predicate offset towards zero. The offsets
    are eliminated from the normal equations, leaving one equation per feature to solve.
    """
    midpoint = (LOWEST_GRADE + HIGHEST_GRADE) / 2
    mean_grade = train_df.select(
        F.coalesce(
            F.sum(F.col("grade") * F.col("count")) / F.sum("count"), F.lit(midpoint)
        )
    ).first()[0]
    columns = [*FEATURES, "target"]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    predicate_stats = materialize(
        train_df.select("*", (F.col("grade") - float(mean_grade)).alias("target"))
        .groupBy("p")
        .agg(
            (F.sum("count") + float(shrinkage)).alias("mass"),
            *(F.sum(F.col("count") * F.col(name)).alias(name) for name in columns),
            *(
                F.sum(F.col("count") * F.col(columns[i]) * F.col(columns[j])).alias(
                    f"m{i}_{j}"
                )
                for i, j in index_pairs
            ),
        )
    ).rows

    moment_exprs = [
        F.coalesce(
            F.sum(
                F.col(f"m{i}_{j}")
                - F.col(columns[i]) * F.col(columns[j]) / F.col("mass")
            ),
            F.lit(0),
        )
        for i, j in index_pairs
    ]
    moments = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(
        index_pairs, predicate_stats.select(*moment_exprs).first()
    ):
        moments[i, j] = moments[j, i] = value
    coefficients = np.linalg.solve(
        moments[:-1, :-1] + ridge * np.eye(len(FEATURES)), moments[:-1, -1]
    )

    weights = dict(zip(FEATURES, coefficients.tolist()))
    offsets = predicate_stats.select(
        "p",
        ((F.col("target") - weighted_sum(weights)) / F.col("mass")).alias("p_offset"),
    )
    return GradeModel(weights, materialize(offsets), mean_grade)


def _rmse(prediction: Column) -> Column:
    return F.sqrt(
        F.sum(F.col("count") * F.pow(F.col("grade") - prediction, 2)) / F.sum("count")
    )
