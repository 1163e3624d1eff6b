"""Reports that group term scores ``(term, score)`` by the graph's classes and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgrank.functions.terms import (
    STANDARD_VOCABULARY,
    Vocabulary,
    is_complete_triple,
    is_literal,
)
from kgrank.operators.scores import filter_above_mean
from kgrank.operators.triples import get_predicate_pairs
from kgrank.plans.checkpoints import SizedFrame, materialize, measure, stage
from kgrank.plans.joins import balanced_join, with_join_hint, lookup
from kgrank.plans.ordering import running_totals, top_k_per_group


def assign_most_specific_class(
    triples: DataFrame, vocabulary: Vocabulary = STANDARD_VOCABULARY
) -> DataFrame:
    """Return ``(s, class_term)`` with each subject's most specific class (fewest members)."""
    members = materialize(
        get_predicate_pairs(triples, vocabulary.type, "s", "class_term")
    ).rows
    class_sizes = materialize(members.groupBy("class_term").count())
    members_with_size = lookup(members, class_sizes, ["class_term"], keys_from=members)
    return members_with_size.groupBy("s").agg(
        F.min(F.struct("count", "class_term"))["class_term"].alias("class_term")
    )


def top_members_per_class(
    triples: DataFrame,
    scores: DataFrame,
    k: int = 10,
    vocabulary: Vocabulary = STANDARD_VOCABULARY,
) -> DataFrame:
    """Return ``(class_term, term, place, score)`` for each class's top ``k`` direct members."""
    members = get_predicate_pairs(triples, vocabulary.type, "term", "class_term")
    scored = lookup(members, materialize(scores), ["term"])
    top_k = top_k_per_group(scored, ["class_term"], [F.desc("score"), "term"], k)
    return top_k.select("class_term", "term", "place", "score")


def compute_label_priors(
    triples: DataFrame, scores: DataFrame, vocabulary: Vocabulary = STANDARD_VOCABULARY
) -> DataFrame:
    """Rank each label's terms by score; ``prior`` is a term's share of the label's total score."""
    candidates = get_predicate_pairs(triples, vocabulary.label, "term", "label")
    scored = lookup(candidates, materialize(scores), ["term"], "left").fillna(
        {"score": 0.0}
    )
    ranked = running_totals(
        scored, ["label"], [F.desc("score"), "term"], place=F.lit(1), mass="score"
    )
    prior = F.try_divide("score", "mass_total").alias("prior")
    return ranked.select("label", "term", "score", prior, "place")


def find_curation_gaps(
    triples: DataFrame, scores: DataFrame, vocabulary: Vocabulary = STANDARD_VOCABULARY
) -> DataFrame:
    """Find non-literal subjects and objects that score above the mean but lack a class or label.

    Returns ``(term, score, n_statements, has_class, has_label)`` where either flag is false.
    ``n_statements`` counts the rows with the term as subject; it is 0 for object-only terms.
    """
    endpoints = triples.filter(is_complete_triple()).select(
        F.stack(F.lit(2), "s", "p", "o", F.lit(None)).alias("term", "says")
    )
    term_stats = (
        endpoints.filter(~is_literal("term"))
        .groupBy("term")
        .agg(
            F.count("says").alias("n_statements"),
            F.bool_or(F.col("says").eqNullSafe(vocabulary.type)).alias("has_class"),
            F.bool_or(F.col("says").eqNullSafe(vocabulary.label)).alias("has_label"),
        )
    )
    above_mean, _ = filter_above_mean(scores)
    incomplete_terms = term_stats.filter(~(F.col("has_class") & F.col("has_label")))
    return with_join_hint(measure(above_mean)).join(incomplete_terms, "term")


def roll_up_class_scores(
    triples: DataFrame, scores: DataFrame, vocabulary: Vocabulary = STANDARD_VOCABULARY
) -> DataFrame:
    """Aggregate member counts and scores per class, including all transitive subclasses.

    Members with a single direct class cannot be double-counted in an ancestor, so they are
    pre-aggregated per class before the join with the hierarchy. Only members with multiple classes
    are joined individually.
    """
    memberships = materialize(
        get_predicate_pairs(triples, vocabulary.type, "term", "stated")
    ).rows
    multi_class_flags = memberships.groupBy("term").agg(
        (F.count("*") > 1).alias("has_several")
    )
    members = materialize(
        multi_class_flags.join(scores, "term", "left").fillna({"score": 0.0})
    )
    pre_aggregated = (
        lookup(memberships, members, ["term"], keys_from=memberships)
        .groupBy(
            "stated",
            "has_several",
            F.when(F.col("has_several"), F.col("term"))
            .otherwise(F.col("stated"))
            .alias("bundle"),
        )
        .agg(F.count("*").alias("n"), F.sum("score").alias("score"))
    )
    parents = materialize(
        get_predicate_pairs(triples, vocabulary.subclass_of, "class_term", "parent")
    )
    ancestors = compute_ancestor_closure(
        memberships.select("stated").distinct(), parents
    )
    per_ancestor = (
        balanced_join(pre_aggregated, ancestors, ["stated"])
        .groupBy("class_term", "has_several", "bundle")
        .agg(
            F.bool_or(F.col("stated") == F.col("class_term")).alias("is_direct"),
            F.max("n").alias("n"),
            F.max("score").alias("score"),
        )
    )
    return per_ancestor.groupBy("class_term").agg(
        F.sum(F.when(F.col("is_direct"), F.col("n")).otherwise(0)).alias("n_direct"),
        F.sum("n").alias("n_members"),
        F.sum("score").alias("total_score"),
    )


def compute_ancestor_closure(classes: DataFrame, parents: SizedFrame) -> SizedFrame:
    """Return the reflexive transitive closure of the hierarchy as ``(stated, class_term)`` pairs.

    Path length doubles on each iteration, so even deep hierarchies need few iterations. The loop
    stops once an iteration adds no new pairs, which also guarantees termination on cycles.
    """
    closure = stage(
        classes.select(F.col("stated").alias("low"), F.col("stated").alias("high"))
    )
    edges = parents.project(
        F.col("class_term").alias("low"), F.col("parent").alias("high")
    )
    while edges.count:
        previous = closure
        closure = stage(_chained(closure, edges).union(closure.rows).distinct())
        previous.release()
        if closure.count == previous.count:
            break
        edges = stage(_chained(edges, edges).distinct())
    return closure.project(
        F.col("low").alias("stated"), F.col("high").alias("class_term")
    )


def _chained(first: SizedFrame, second: SizedFrame) -> DataFrame:
    next_hop = second.project(F.col("low").alias("via"), "high")
    return balanced_join(first.rows.toDF("low", "via"), next_hop, ["via"]).select(
        "low", "high"
    )
