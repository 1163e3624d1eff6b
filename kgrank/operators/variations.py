"""Multiple rankings of one table in a single run: by damping factor, topic, weighting or dataset.

Independent graphs, such as the datasets of a table, are combined into one, so a large graph uses
all tasks and a small one adds no extra job. Each is normalized by its own size and stops iterating
once it has converged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgrank.functions.numeric import is_finite
from kgrank.operators.changes import before_and_after
from kgrank.operators.graph import TripleGraph, build_graph, build_term_transition
from kgrank.operators.propagation import (
    Message,
    Propagation,
    TransitionMatrix,
    propagating,
)
from kgrank.operators.ranking import (
    DEFAULT_SETTINGS,
    RankSettings,
    restart_score,
    initial_score,
)
from kgrank.operators.walk import Walk, run_walks
from kgrank.plans.checkpoints import SizedFrame, materialize
from kgrank.plans.joins import with_join_hint, lookup
from kgrank.plans.ordering import add_row_numbers
from kgrank.session import rebind_to_session

TOPICS_PER_RUN = 16


def sweep_damping(
    graph: TripleGraph,
    damping_factors: Sequence[float],
    settings: RankSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return ``(damping, term, score, iterations)`` for each damping factor."""
    walks = {
        f"walk{k}": Walk.uniform(graph, replace(settings, damping=damping))
        for k, damping in enumerate(damping_factors)
    }
    state, traces = run_walks(graph.transition(), walks)
    score_structs = [
        F.struct(
            F.lit(float(damping)).alias("damping"),
            F.col(name).alias("score"),
            F.lit(len(traces[name])).alias("iterations"),
        )
        for damping, name in zip(damping_factors, walks)
    ]
    labelled = graph.label_terms(state.project("id", *walks))
    unpivoted = labelled.select("term", F.inline(F.array(*score_structs)))
    return unpivoted.select("damping", "term", "score", "iterations")


def rank_variants(
    graph: TripleGraph, settings: RankSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each of a graph's ``variants`` independently, with its own size and convergence check.

    Returns ``term`` and one score column per variant, null where the term is not in the variant.
    """
    count_exprs = [F.count_if(F.col(name) > 0).alias(name) for name in graph.variants]
    n_triples = graph.triples.select(*count_exprs).first()
    n_terms = graph.terms.rows.select(*count_exprs).first()

    def build_walk(name: str) -> Walk:
        start = initial_score(n_triples[name], n_terms[name])
        restart = restart_score(settings.damping, n_terms[name])
        masked_scores = [
            F.when(F.col(f"out_{name}") > 0, value).otherwise(0.0)
            for value in (start, restart)
        ]
        return Walk(*masked_scores, settings, weight=name)

    state, _ = run_walks(
        graph.transition(), {f"{v}_score": build_walk(v) for v in graph.variants}
    )
    score_columns = [
        F.when(F.col(f"out_{name}") > 0, F.col(f"{name}_score")).alias(name)
        for name in graph.variants
    ]
    return graph.label_terms(state.project("id", *score_columns))


def compare_duplicate_effect(
    triples: DataFrame, settings: RankSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score every term with and without duplicate triples, and add the ratio of the two scores."""
    graph = build_graph(triples)
    degrees = graph.terms.rows.select("id", "degree").join(graph.inflow(), "id")
    transition = build_term_transition(
        degrees.select(
            "id",
            "degree",
            F.col("degree").alias("repeated"),
            F.rint(3 * F.col("inflow")).alias("once"),
        ),
        graph.triples.select(
            "*", F.col("copies").alias("repeated"), F.lit(1).cast("long").alias("once")
        ),
        graph.n_triples,
        variants=["repeated", "once"],
    )
    base_walk = Walk.uniform(graph, settings)
    walks = {
        "score_all": replace(base_walk, weight="repeated"),
        "score_distinct": replace(base_walk, weight="once"),
    }
    state, _ = run_walks(transition, walks)
    scores = graph.label_terms(state.project("id", *walks))
    return scores.select(
        "*", (F.col("score_all") / F.col("score_distinct")).alias("ratio")
    )


def compute_rank_drift(
    triples: DataFrame,
    resolved_changes: SizedFrame,
    settings: RankSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score every term before and after applying the resolved changes from a change feed."""
    graph = build_graph(
        before_and_after(triples, resolved_changes), variants=["old", "new"]
    )
    return rank_variants(graph, settings).select(
        "term",
        F.col("old").alias("old_score"),
        F.col("new").alias("new_score"),
        (F.col("new") / F.col("old")).alias("ratio"),
    )


def rank_topics(
    graph: TripleGraph,
    topic_terms: DataFrame,
    settings: RankSettings = DEFAULT_SETTINGS,
    topics_per_run: int = TOPICS_PER_RUN,
) -> DataFrame:
    """Return ``(topic, term, score)`` from personalized walks seeded with each topic's terms.

    ``topic_terms`` is ``(topic, term, weight)``. Only finite, positive weights of terms in the
    graph are used, and topics without any are omitted. Topics run in batches of ``topics_per_run``.
    """
    valid_weights = materialize(
        topic_terms.filter((F.col("weight") > 0) & is_finite("weight"))
    )
    seed_terms = valid_weights.with_rows(valid_weights.rows.select("term").distinct())
    matched_terms = materialize(
        graph.terms.rows.join(with_join_hint(seed_terms), "term", "semi")
    )
    weights = lookup(valid_weights.rows, matched_terms, ["term"])
    topics = add_row_numbers(
        weights.groupBy("topic").agg(F.sum("weight").alias("total")), "topic_no"
    )
    if not topics.count:
        return weights.select("topic", "term", F.col("weight").alias("score"))

    indexed_weights = lookup(weights, topics, ["topic"])
    seeds = indexed_weights.select(
        "topic_no", "id", (F.col("weight") / F.col("total")).alias("share")
    )
    batch_scores = [
        _rank_from_seeds(
            graph,
            seeds,
            range(offset, min(offset + topics_per_run, topics.count)),
            settings,
        )
        for offset in range(0, topics.count, topics_per_run)
    ]
    scores = lookup(reduce(DataFrame.union, batch_scores), topics, ["topic_no"])
    return scores.select("topic", "term", "score")


def _rank_from_seeds(
    graph: TripleGraph, seeds: DataFrame, topic_numbers: range, settings: RankSettings
) -> DataFrame:
    share_exprs = [
        F.sum(F.when(F.col("topic_no") == n, F.col("share")).otherwise(0)).alias(
            f"share{n}"
        )
        for n in topic_numbers
    ]
    restart_weights = with_join_hint(materialize(seeds.groupBy("id").agg(*share_exprs)))
    initial_scores = {
        f"topic{n}": F.coalesce(f"share{n}", F.lit(0.0)) for n in topic_numbers
    }
    restart_prob = 1 - settings.damping
    walks = {
        name: Walk(start, restart_prob * start, settings)
        for name, start in initial_scores.items()
    }
    state, _ = run_walks(graph.transition().with_values(restart_weights), walks)
    score_structs = [
        F.struct(
            F.lit(n).cast("long").alias("topic_no"), F.col(f"topic{n}").alias("score")
        )
        for n in topic_numbers
    ]
    labelled = graph.label_terms(state.project("id", *walks))
    return labelled.select("term", F.inline(F.array(*score_structs)))


def rank_per_group(
    triples: DataFrame, by: str, settings: RankSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``(by, term, score, iterations)`` per value of a string column, including null."""
    # Build a null-safe join key: null becomes "" and every other value is prefixed with "=".
    keyed = triples.select(
        "*", F.coalesce(F.concat(F.lit("="), by), F.lit("")).alias("graph_key")
    )
    graph = build_graph(keyed, by=["graph_key"])
    sizes = _compute_graph_sizes(graph)
    scores = _iterate_per_graph(graph.transition(), sizes, settings)
    return graph.label_terms(scores).select(
        F.when(F.col("graph_key") == "", None)
        .otherwise(F.substr("graph_key", F.lit(2)))
        .alias(by),
        "term",
        "score",
        "iterations",
    )


def _compute_graph_sizes(graph: TripleGraph) -> SizedFrame:
    indicators = graph.triples.select(
        "graph_key", F.lit(1.0).alias("t"), F.lit(0.0).alias("n")
    ).union(
        graph.terms.rows.select(
            "graph_key", F.lit(0.0).alias("t"), F.lit(1.0).alias("n")
        )
    )
    sizes = indicators.groupBy("graph_key").agg(
        F.sum("t").alias("t"), F.sum("n").alias("n")
    )
    return materialize(add_row_numbers(sizes, "graph_no").rows)


def _iterate_per_graph(
    transition: TransitionMatrix, sizes: SizedFrame, settings: RankSettings
) -> SizedFrame:
    nodes = lookup(transition.nodes, sizes, ["graph_key"])
    n_triples, n_terms = F.col("t"), F.col("n")
    initial_columns = [
        (n_triples / (n_terms * (n_triples + n_terms))).alias("score"),
        ((1 - settings.damping) / n_terms).alias("restart"),
    ]
    results, n_active = [], sizes.count
    with propagating(
        replace(transition, nodes=nodes), "graph_no", *initial_columns
    ) as propagation:
        for iteration in count(1):
            finished = _run_step(
                propagation, settings, is_last=iteration >= settings.max_steps
            )
            n_active -= finished.count
            if finished.count or not n_active:
                scores = propagation.state.select(
                    "graph_no", "id", "score", F.lit(iteration).alias("iterations")
                )
                final_scores = lookup(
                    scores, finished, ["graph_no"], "semi", keys_from=scores
                )
                results.append(materialize(final_scores.drop("graph_no")))
                propagation.state = lookup(
                    propagation.state, finished, ["graph_no"], "anti"
                )
            if not n_active:
                break
    df = rebind_to_session(
        nodes.sparkSession, reduce(DataFrame.union, (result.rows for result in results))
    )
    return SizedFrame(
        df, sum(r.count for r in results), sum(r.size_bytes for r in results), {}
    )


def _run_step(
    propagation: Propagation, settings: RankSettings, is_last: bool
) -> SizedFrame:
    """Run one iteration on all active graphs and return the ``graph_no`` of those that finish."""
    new_score = F.col("restart") + float(settings.damping) * F.col("received")
    propagation.advance(
        propagation.receive({"received": Message(F.col("score"))}).select(
            *propagation.carried,
            "graph_no",
            "restart",
            (new_score - F.col("score")).alias("change"),
            new_score.alias("score"),
        )
    )
    deltas = propagation.state.groupBy("graph_no").agg(
        F.sqrt(F.sum(F.col("change") * F.col("change"))).alias("delta")
    )
    finished = (
        deltas
        if is_last
        else deltas.filter(F.col("delta") <= float(settings.tolerance))
    )
    return materialize(finished.select("graph_no"))
