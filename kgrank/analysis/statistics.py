"""Exact and approximate graph and score statistics, for sizing jobs and choosing thresholds."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgrank.functions.terms import POSITIONS, is_complete_triple
from kgrank.operators.term_ids import assign_term_ids
from kgrank.operators.triples import deduplicate_triples, explode_terms, with_copies
from kgrank.plans.checkpoints import materialize
from kgrank.plans.ordering import running_totals

# Graph metric columns and their display labels in reports.
METRIC_LABELS = {
    "n_rows": "Rows",
    "n_triples": "Triples",
    "n_terms": "Terms",
    "n_cells": "Matrix cells",
    "max_degree": "Largest degree",
}


_SKETCH_MERGE_PARTITIONS = 256


def compute_graph_statistics(triples: DataFrame) -> DataFrame:
    """Compute the ``METRIC_LABELS`` metrics per dataset and overall, distinguished by ``scope``."""
    rows = with_copies(triples)
    degree = F.sum("copies").alias("copies")
    degrees = materialize(
        explode_terms(rows).groupBy("dataset", "term").agg(degree)
    ).rows
    term_ids = assign_term_ids(degrees.groupBy("term").agg(degree))
    encoded = term_ids.encode(rows, POSITIONS).select(
        "dataset",
        "copies",
        *(F.col(f"{position}_id").alias(position) for position in POSITIONS),
    )
    dataset_triples = deduplicate_triples(encoded, by=["dataset"])

    per_dataset = _aggregate_metrics(dataset_triples, degrees, ["dataset"])
    overall = _aggregate_metrics(
        deduplicate_triples(dataset_triples), term_ids.terms.rows, []
    )
    combined = per_dataset.withColumn("scope", F.lit("dataset")).unionByName(
        overall.withColumn("scope", F.lit("all")), allowMissingColumns=True
    )
    return combined.select("scope", "dataset", *METRIC_LABELS)


def _aggregate_metrics(
    triple_counts: DataFrame, degrees: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    triple_metrics = triple_counts.groupBy(*group_cols).agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_triples"),
        F.sum(
            1
            + (F.col("p") != F.col("s")).cast("int")
            + ((F.col("o") != F.col("s")) & (F.col("o") != F.col("p"))).cast("int")
        ).alias("n_cells"),
    )
    term_metrics = degrees.groupBy(*group_cols).agg(
        F.count("*").alias("n_terms"), F.max("copies").alias("max_degree")
    )
    combined = triple_metrics.unionByName(term_metrics, allowMissingColumns=True)
    return combined.groupBy(*group_cols).agg(
        *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in METRIC_LABELS)
    )


def estimate_counts(triples: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate distinct triples and terms per dataset and overall, in one pass with HLL sketches.

    The standard error is about ``2 ** (-precision_bits / 2)``: 0.6% by default.
    """

    def build_sketch(*columns: str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*columns), precision_bits)

    per_dataset = triples.filter(is_complete_triple()).groupBy("dataset")
    sketches = materialize(
        per_dataset.agg(
            F.count("*").alias("n_rows"),
            build_sketch(*POSITIONS).alias("triples"),
            F.hll_union(
                F.hll_union(build_sketch("s"), build_sketch("p")), build_sketch("o")
            ).alias("terms"),
        )
    ).rows
    overall = sketches.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.hll_union_agg("triples").alias("triples"),
        F.hll_union_agg("terms").alias("terms"),
    )
    combined = sketches.withColumn("scope", F.lit("dataset")).unionByName(
        overall.withColumn("scope", F.lit("all")), allowMissingColumns=True
    )
    estimates = [
        F.hll_sketch_estimate(name).alias(f"est_{name}")
        for name in ("triples", "terms")
    ]
    return combined.select("scope", "dataset", "n_rows", *estimates)


def estimate_hubs(
    triples: DataFrame, min_share: float = 1e-3, max_error: float = 2e-4
) -> DataFrame:
    """Return ``(term, est_degree)`` for terms with at least ``min_share`` of all term occurrences.

    Estimates are accurate to within ``max_error`` times the total number of occurrences, and terms
    within that margin of the threshold may also be returned. Only fixed-size frequent-item sketches
    are shuffled, using a two-level merge.
    """
    # A sketch that tracks m items has an error of at most 3.5 / m of its input size.
    max_items_tracked = math.ceil(3.5 / max_error)
    max_results = min(
        max_items_tracked, math.ceil(1 / max(max_error, min_share - 2 * max_error))
    )
    sketches = (
        explode_terms(triples)
        .select(
            "term", (F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS).alias("merger")
        )
        .groupBy("merger")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("term"), F.lit(max_items_tracked)
            ).alias("sketch"),
            F.count("*").alias("n"),
        )
    )
    # Combining sketches fails on empty input; grouping by a constant returns no rows instead.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("n").alias("n"),
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_results)
    )
    hubs = merged.select(F.inline(frequent_items).alias("term", "est_degree"), "n")
    return hubs.filter(
        F.col("est_degree") >= float(min_share - max_error) * F.col("n")
    ).drop("n")


def estimate_percentiles(
    scores: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return ``(run_no, pct, n_terms, est_score)``, with relative rank error ``1 / accuracy``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    per_run = scores.groupBy("run_no").agg(
        F.count("*").alias("n_terms"),
        F.percentile_approx("score", quantiles, accuracy).alias("estimates"),
    )
    pairs = F.inline(F.arrays_zip(F.lit(list(percentiles)), "estimates")).alias(
        "pct", "est_score"
    )
    exploded = per_run.select("run_no", "n_terms", pairs)
    return exploded.select("run_no", "pct", "n_terms", "est_score")


def compute_score_concentration(scores: DataFrame) -> DataFrame:
    """Return ``(run_no, n_terms, mean_score, gini, top_share)`` over each run's positive scores.

    ``gini`` is 0 if all scores are equal and approaches 1 if a single term has the entire score.
    ``top_share`` is the fraction of the total held by the top 1% of terms (count rounded up).
    """
    score_counts = (
        scores.filter(F.col("score") > 0)
        .groupBy("run_no", "score")
        .agg(F.count("*").alias("n"))
    )
    ranked = running_totals(
        score_counts, ["run_no"], [F.desc("score")], place="n"
    ).select(
        "run_no",
        "score",
        "n",
        (F.col("place") - F.col("n")).alias("n_better"),
        F.col("place_total").alias("n_terms"),
    )
    gini_weight = F.col("n_terms") - F.col("n") - 2 * F.col("n_better")
    n_in_top = F.greatest(
        F.lit(0),
        F.least(
            "n",
            F.call_function("div", F.col("n_terms") + 99, F.lit(100))
            - F.col("n_better"),
        ),
    )
    return ranked.groupBy("run_no", "n_terms").agg(
        (F.sum(F.col("score") * F.col("n")) / F.col("n_terms")).alias("mean_score"),
        (
            F.sum(F.col("score") * F.col("n") * gini_weight)
            / F.sum(F.col("score") * F.col("n"))
            / F.col("n_terms")
        ).alias("gini"),
        (F.sum(F.col("score") * n_in_top) / F.sum(F.col("score") * F.col("n"))).alias(
            "top_share"
        ),
    )
