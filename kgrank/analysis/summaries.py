"""Graph summaries and score attribution. Scored triples have the schema ``(s, p, o, score)``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgrank.analysis import blockwise
from kgrank.functions.numeric import exceeds_mean, quantize_score, deterministic_uniform
from kgrank.functions.terms import POSITION_IDS, POSITIONS
from kgrank.operators.graph import TripleGraph
from kgrank.operators.ranking import Ranking
from kgrank.operators.scores import (
    filter_above_mean,
    order_by_score_desc,
    checkpoint_with_mean,
)
from kgrank.plans.checkpoints import with_size_bound, materialize, measure
from kgrank.plans.joins import (
    prefilter_for_join,
    fits_broadcast,
    with_join_hint,
    lookup,
    lookup_each,
)
from kgrank.plans.ordering import running_totals, top_k_per_group

# Quantized score values per bucket. Gives 90 buckets per power of ten, regardless of data size.
_KEYS_PER_BAND = 10**7
# Relative tolerance that safely covers floating-point differences due to summation order.
_SUM_MARGIN = 1e-6


def select_above_mean_triples(
    ranking: Ranking[TripleGraph], triples: DataFrame
) -> DataFrame:
    """Return the ranked table's distinct ``(s, p, o, dataset)`` rows that score above the mean.

    If there are too many to broadcast, they are joined on ids only and then decoded back to text.
    """
    above_mean, _ = filter_above_mean(
        ranking.encoded_triples().select(*POSITION_IDS, "score")
    )
    selected_ids = measure(above_mean.drop("score"))
    encoded = ranking.graph.encode(triples)
    join_keys = list(POSITION_IDS)
    if fits_broadcast(selected_ids):
        return (
            encoded.join(with_join_hint(selected_ids), join_keys, "semi")
            .select(*POSITIONS, "dataset")
            .distinct()
        )
    candidates = prefilter_for_join(
        encoded.select(*join_keys, "dataset"), selected_ids, join_keys
    ).distinct()
    matched = materialize(lookup(candidates, selected_ids, join_keys, "semi"))
    return ranking.graph.decode(matched.rows).select(*POSITIONS, "dataset")


def best_facts_per_subject(scored: DataFrame | Ranking, k: int = 5) -> DataFrame:
    """Return the ``k`` highest-scoring triples per subject, with their rank in ``place``.

    For a block-partitioned ranking, only the top-``k`` candidates of subjects that span multiple
    blocks are shuffled.
    """
    if blocks := blockwise.get_scored_blocks(scored):
        top_k = blockwise.top_triples_per_subject(blocks, k)
    else:
        triples = blockwise.to_scored_triples_df(scored).select(*POSITIONS, "score")
        top_k = top_k_per_group(triples, ["s"], order_by_score_desc("p", "o"), k)
    return top_k.select(*POSITIONS, "place", "score")


def select_triples_by_coverage(scored: DataFrame, coverage: float = 0.5) -> DataFrame:
    """Return the fewest top-scoring triples that account for ``coverage`` of the total score.

    ``covered`` is the cumulative fraction of the total up to and including each triple. Totals per
    score bucket are computed first to find a cutoff, so only triples at or above it are sorted.
    """
    triples = scored.select(*POSITIONS, "score")
    bucket = F.floor(quantize_score("score") / _KEYS_PER_BAND)
    bucket_sums = (
        triples.dropna(subset="score").groupBy(bucket).agg(F.sum("score")).collect()
    )
    total = math.fsum(bucket_sum for _, bucket_sum in bucket_sums)
    running_sum = 0.0
    min_bucket = 0
    for bucket_id, bucket_sum in sorted(bucket_sums, reverse=True):
        if running_sum + min(0.0, bucket_sum) <= coverage * total + _SUM_MARGIN * abs(
            total
        ):
            min_bucket = bucket_id
        running_sum += bucket_sum
    cumulative = running_totals(
        triples.filter(bucket >= min_bucket),
        [],
        order_by_score_desc(*POSITIONS),
        held="score",
    )
    selected = cumulative.filter(
        F.col("held") - F.col("score") < float(coverage) * total
    )
    return selected.select(
        *POSITIONS, "score", (F.col("held") / total).alias("covered")
    )


def summarize_schema(ranking: Ranking[TripleGraph], classes: DataFrame) -> DataFrame:
    """Aggregate a graph to ``(subject_class, p, object_class, n_triples, total_score)``.

    ``classes`` is ``(s, class_term)``, with at most one class per term in the graph. Terms without
    an entry, such as literals, get a null class.
    """
    terms = ranking.graph.terms
    class_by_id = ranking.graph.ids.encode(classes, ["s"]).select(
        F.col("s_id").alias("id"), F.col("class_term").alias("class")
    )
    scored = ranking.encoded_triples().select(*POSITION_IDS, "score")
    degrees = terms.rows.select("id", "degree")
    with_classes = lookup_each(
        scored, ["s_id", "o_id"], materialize(class_by_id), "left", degrees=degrees
    )
    edges = with_classes.groupBy(
        F.col("s_id_class").alias("subject_class"),
        "p_id",
        F.col("o_id_class").alias("object_class"),
    ).agg(F.count("*").alias("n_triples"), F.sum("score").alias("total_score"))
    decoded = lookup(
        edges,
        terms.project(F.col("id").alias("p_id"), F.col("term").alias("p")),
        ["p_id"],
    )
    return decoded.select(
        "subject_class", "p", "object_class", "n_triples", "total_score"
    )


def sample_by_score(
    scored: DataFrame, mean: float, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample each triple with a ``probability`` of ``fraction * score / mean``, capped at 1.

    Sampling is based on a hash of the triple, so it is deterministic across reruns and task retries.
    """
    probability = F.least(
        F.lit(1.0), float(fraction) * F.col("score") / float(mean)
    ).alias("probability")
    weighted = scored.select(*POSITIONS, probability)
    return weighted.filter(
        deterministic_uniform(*POSITIONS, seed=seed) < F.col("probability")
    )


def aggregate_by_predicate(ranking: Ranking[TripleGraph]) -> DataFrame:
    """Aggregate triple scores per predicate, and count its triples above the graph-wide mean."""
    scored, mean = checkpoint_with_mean(
        ranking.encoded_triples().select(F.col("p_id").alias("id"), "score")
    )
    totals = scored.groupBy("id").agg(
        F.count("*").alias("n_triples"),
        F.sum("score").alias("total_score"),
        F.max("score").alias("max_score"),
        F.count_if(exceeds_mean(F.col("score"), F.lit(mean))).alias("n_salient"),
    )
    return ranking.graph.label_terms(materialize(totals)).withColumnRenamed("term", "p")


def attribute_scores_to_datasets(
    ranking: Ranking[TripleGraph], triples: DataFrame
) -> DataFrame:
    """Attribute each triple's score to its source datasets, weighted by rows in the ranked table.

    ``sole_credit`` is the score from triples that appear only in that dataset.
    """
    dataset_counts = ranking.graph.encode(triples).groupBy("dataset", *POSITION_IDS)
    dataset_counts = dataset_counts.agg(F.sum("copies").alias("supplied"))
    scored = ranking.encoded_triples().select(*POSITION_IDS, "copies", "score")
    joined = lookup(
        dataset_counts, with_size_bound(scored, ranking.graph.n_triples), POSITION_IDS
    )
    attribution = materialize(
        joined.groupBy("dataset").agg(
            F.sum("supplied").alias("n_rows"),
            F.sum(F.col("score") * F.col("supplied") / F.col("copies")).alias("credit"),
            F.sum(
                F.when(F.col("supplied") == F.col("copies"), F.col("score")).otherwise(
                    0
                )
            ).alias("sole_credit"),
        ),
        total=F.coalesce(F.sum("credit"), F.lit(1)),
    )
    fraction = (F.col("credit") / float(attribution.metrics["total"])).alias("fraction")
    return attribution.rows.select(
        "dataset", "n_rows", "credit", fraction, "sole_credit"
    )


def explain_terms(scored: DataFrame | Ranking, k: int = 3) -> DataFrame:
    """Return ``(term, place, p, received)``: each term's top ``k`` predicates by contributed score.

    A triple contributes a third of its score to each of its subject, predicate and object. For a
    block-partitioned ranking, only the partial sums of terms that span multiple blocks are shuffled.
    """
    if blocks := blockwise.get_scored_blocks(scored):
        top_k = blockwise.top_predicates_per_term(blocks, k)
    else:
        term = F.explode(F.array("s", "p", "o")).alias("term")
        exploded = blockwise.to_scored_triples_df(scored).select(term, "p", "score")
        contributions = exploded.groupBy("term", "p").agg(
            (F.sum("score") / 3).alias("score")
        )
        top_k = top_k_per_group(contributions, ["term"], order_by_score_desc("p"), k)
    return top_k.select("term", "place", "p", F.col("score").alias("received"))


def score_triples_from_terms(graph: TripleGraph, scores: DataFrame) -> DataFrame:
    """Score triples from precomputed ``(term, score)`` without iterating; missing terms score 0."""
    term_scores = graph.terms.rows.join(scores, "term", "left")
    state = materialize(
        term_scores.select("id", "degree", F.coalesce("score", F.lit(0)).alias("score"))
    )
    return graph.label_triples(graph.spread(state, score=F.col("score"))).select(
        *POSITIONS, "score"
    )
