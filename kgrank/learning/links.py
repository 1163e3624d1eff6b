"""Rule-based link prediction, with rule confidence estimated from the existing triples.

Three rule types are mined, each in time linear in the size of the graph:

* ``class``: instances of a class tend to have a given predicate and object.
* ``neighbour``: subjects linked by a predicate to an instance of a class tend to share that class.
* ``mutual``: a predicate tends to be symmetric.

Each candidate is scored by its highest-confidence rule. Triples about literals are not predicted.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgrank.analysis.classes import assign_most_specific_class
from kgrank.functions.terms import (
    POSITION_IDS,
    POSITIONS,
    STANDARD_VOCABULARY,
    Vocabulary,
    is_complete_triple,
    is_literal,
)
from kgrank.operators.graph import build_graph
from kgrank.operators.scores import filter_above_mean
from kgrank.operators.walk import rank_by_walk
from kgrank.plans.checkpoints import SizedFrame, materialize
from kgrank.plans.joins import with_join_hint, lookup, lookup_each
from kgrank.plans.ordering import add_row_numbers, running_totals, top_k_per_group
from kgrank.session import run_concurrently

MIN_SUPPORT = 2
# Pseudo-count of negative examples, which prevents overconfidence in rules with few observations.
CONFIDENCE_SMOOTHING = 5


def select_above_mean_subjects(triples: DataFrame) -> DataFrame:
    """Return the subjects ``s`` whose random walk score exceeds the mean over all subjects."""
    graph = build_graph(triples)
    subjects = graph.triples.select(F.col("s_id").alias("id")).distinct()
    scores = rank_by_walk(graph).state.rows.select("id", "score")
    above_mean, _ = filter_above_mean(scores.join(subjects, "id"))
    return graph.label_terms(materialize(above_mean.select("id"))).select(
        F.col("term").alias("s")
    )


def predict_links(
    triples: DataFrame,
    subjects: DataFrame,
    k: int = 5,
    vocabulary: Vocabulary = STANDARD_VOCABULARY,
) -> DataFrame:
    """Return the top ``k`` new triples per subject as ``(s, p, o, confidence, rule, place)``.

    Terms are dictionary-encoded in lexicographic order before rule mining, so ties break the same
    way as on the original strings. Only the final predictions are decoded.
    """
    graph = build_graph(
        triples.filter(is_complete_triple() & ~is_literal("o")).select(*POSITIONS)
    )
    terms = add_row_numbers(
        graph.terms.rows.select("id", "term"), "number", order_by=["term"]
    )
    degrees = graph.terms.rows.select("id", "degree")
    with_ordinals = lookup_each(
        graph.triples.select(*POSITION_IDS),
        POSITION_IDS,
        terms.project("id", "number"),
        repetitive=["p_id"],
        degrees=degrees,
    )
    encoded = materialize(
        with_ordinals.select(*(F.col(f"{c}_id_number").alias(c) for c in POSITIONS))
    )
    subject_terms = materialize(subjects.select(F.col("s").alias("term")).distinct())
    target_subjects = materialize(
        terms.rows.join(with_join_hint(subject_terms), "term")
        .select("number")
        .toDF("s")
    )

    # Literals share a prefix, so their ordinals are contiguous. The sentinel -1 matches no term.
    literal_ordinal = F.when(is_literal("term"), F.col("number"))
    type_ordinal_expr = F.max(F.when(F.col("term") == vocabulary.type, F.col("number")))
    ordinals = terms.rows.select(
        type_ordinal_expr, F.min(literal_ordinal), F.max(literal_ordinal)
    ).first()
    type_ordinal, min_literal, max_literal = (
        -1 if ordinal is None else ordinal for ordinal in ordinals
    )
    encoded_vocabulary = replace(vocabulary, type=type_ordinal)
    top_candidates = materialize(
        _top_link_candidates(
            encoded.rows,
            target_subjects,
            k,
            encoded_vocabulary,
            F.col("s").between(min_literal, max_literal),
        )
    )

    decoded = lookup_each(
        top_candidates.rows,
        POSITIONS,
        terms.project("number", "term"),
        repetitive=["p"],
    )
    term_cols = [F.col(f"{c}_term").alias(c) for c in POSITIONS]
    return decoded.select(*term_cols, "confidence", "rule", "place")


def _top_link_candidates(
    triples: DataFrame,
    target_subjects: SizedFrame,
    k: int,
    vocabulary: Vocabulary,
    has_literal_subject: Column,
) -> DataFrame:
    spark = triples.sparkSession
    classes = materialize(assign_most_specific_class(triples, vocabulary))
    class_candidates, neighbour_candidates, symmetry_candidates = run_concurrently(
        spark,
        lambda: _class_rule_candidates(triples, classes, target_subjects, k),
        lambda: _neighbour_rule_candidates(triples, classes, vocabulary),
        lambda: _symmetry_rule_candidates(triples, has_literal_subject),
    )
    edge_candidates = lookup(
        neighbour_candidates.unionByName(symmetry_candidates),
        target_subjects,
        ["s"],
        "semi",
    )
    candidates = (
        class_candidates.unionByName(edge_candidates)
        .groupBy(*POSITIONS)
        .agg(F.max(F.struct("confidence", "rule")).alias("best"))
        .select(*POSITIONS, "best.*")
    )
    return top_k_per_group(candidates, ["s"], [F.desc("confidence"), "p", "o"], k)


def _class_rule_candidates(
    triples: DataFrame, classes: SizedFrame, target_subjects: SizedFrame, k: int
) -> DataFrame:
    """Return candidates from the top ``k`` class rules that each subject does not yet satisfy.

    This avoids joining each subject to every rule of its class. The rank (``place``) of a subject's
    ``n``-th unsatisfied rule is ``n`` plus the number of higher-ranked rules that it satisfies, so
    the rule can be looked up by rank.
    """
    typed_triples = materialize(lookup(triples, classes, ["s"], keys_from=triples)).rows
    class_sizes = materialize(
        classes.rows.groupBy("class_term").agg(F.count("*").alias("cases"))
    )
    support = typed_triples.groupBy("class_term", "p", "o").agg(
        F.count("*").alias("support")
    )
    rules = _filter_and_score_rules(
        lookup(support, class_sizes, ["class_term"]), "class"
    )
    ranked = running_totals(
        rules, ["class_term"], [F.desc("confidence"), "p", "o"], place=F.lit(1)
    )
    rules = materialize(ranked.drop("place_total"))

    target_triples = lookup(
        typed_triples, target_subjects, ["s"], "semi", keys_from=typed_triples
    )
    satisfied = lookup(
        target_triples, rules, ["class_term", "p", "o"], keys_from=typed_triples
    ).select("s", "place")
    skip_exprs = [
        F.count_if(F.col("place") - F.col("nth") < n).alias(f"skip{n}")
        for n in range(1, k + 1)
    ]
    skip_counts = (
        running_totals(satisfied, ["s"], ["place"], nth=F.lit(1))
        .groupBy("s")
        .agg(*skip_exprs)
    )
    rank_exprs = [n + F.coalesce(f"skip{n}", F.lit(0)) for n in range(1, k + 1)]
    candidates = classes.rows.join(target_subjects.rows, "s").join(
        skip_counts, "s", "left"
    )
    candidates = candidates.select(
        "s", "class_term", F.explode(F.array(*rank_exprs)).alias("place")
    )
    return lookup(candidates, rules, ["class_term", "place"]).drop(
        "class_term", "place"
    )


def _neighbour_rule_candidates(
    triples: DataFrame, classes: SizedFrame, vocabulary: Vocabulary
) -> DataFrame:
    with_object_class = lookup(
        triples,
        classes.project(F.col("s").alias("o"), "class_term"),
        ["o"],
        keys_from=triples,
    )
    inferred = with_object_class.select(
        "s", F.col("p").alias("via"), F.col("class_term").alias("o")
    ).distinct()
    type_predicate = F.lit(vocabulary.type).cast("long")
    return _score_and_apply_rules(
        inferred.withColumn("p", type_predicate), ["via", "o"], triples, "neighbour"
    )


def _symmetry_rule_candidates(
    triples: DataFrame, has_literal_subject: Column
) -> DataFrame:
    inferred = triples.filter((F.col("s") != F.col("o")) & ~has_literal_subject).select(
        F.col("o").alias("s"), "p", F.col("s").alias("o")
    )
    return _score_and_apply_rules(inferred, ["p"], triples, "mutual")


def _score_and_apply_rules(
    inferred: DataFrame, rule_key: list[str], triples: DataFrame, name: str
) -> DataFrame:
    """Score rules by the fraction of their inferred triples that exist; return the missing ones."""
    existing = triples.select(*POSITIONS, F.lit(True).alias("holds"))
    flagged = materialize(inferred.join(existing, list(POSITIONS), "left")).rows
    rule_counts = flagged.groupBy(*rule_key).agg(
        F.count("holds").alias("support"), F.count("*").alias("cases")
    )
    missing = flagged.filter(F.col("holds").isNull())
    candidates = lookup(
        missing,
        materialize(_filter_and_score_rules(rule_counts, name)),
        rule_key,
        keys_from=missing,
    )
    return candidates.select(*POSITIONS, "confidence", "rule")


def _filter_and_score_rules(rule_counts: DataFrame, name: str) -> DataFrame:
    return (
        rule_counts.filter(F.col("support") >= MIN_SUPPORT)
        .withColumn(
            "confidence", F.col("support") / (F.col("cases") + CONFIDENCE_SMOOTHING)
        )
        .withColumn("rule", F.lit(name))
        .drop("support", "cases")
    )
