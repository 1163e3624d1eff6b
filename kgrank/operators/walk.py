"""Random walk with restart: iterate ``score <- restart + damping * received`` until convergence."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgrank.functions.numeric import is_finite
from kgrank.operators.blocks import (
    BlockGraph,
    StepResult,
    Terms,
    in_blocks,
    should_use_blocks,
)
from kgrank.operators.graph import Graph, TripleGraph
from kgrank.operators.matrix import sum_duplicate_cells
from kgrank.operators.propagation import (
    Message,
    Propagation,
    TransitionMatrix,
    propagating,
)
from kgrank.operators.ranking import (
    DEFAULT_SETTINGS,
    Ranking,
    RankSettings,
    Step,
    restart_score,
    initial_score,
)
from kgrank.operators.vectors import constant_vector
from kgrank.plans.checkpoints import SizedFrame, materialize

Traces = dict[str, list[Step]]


@dataclass(frozen=True)
class Walk:
    """A random walk. ``start`` and ``restart`` are per-node scores; ``weight`` is an edge column."""

    start: Column
    restart: Column
    settings: RankSettings = DEFAULT_SETTINGS
    weight: str = "weight"

    @classmethod
    def uniform(cls, graph: Graph, settings: RankSettings = DEFAULT_SETTINGS) -> Walk:
        """Return the standard walk, with uniform initial and restart scores across all terms."""
        start = initial_score(graph.n_triples, graph.n_terms)
        return cls(
            F.lit(start),
            F.lit(restart_score(settings.damping, graph.n_terms)),
            settings,
        )


@dataclass(frozen=True)
class BlockRanking(Ranking[TripleGraph]):
    """A ranking whose triples are scored locally within their blocks."""

    blocks: BlockGraph

    def encoded_triples(self) -> DataFrame:
        if self.graph.keep_text and not self.blocks.layout:
            return super().encoded_triples()
        return self.blocks.triples()


def rank_by_walk(graph: Graph, settings: RankSettings = DEFAULT_SETTINGS) -> Ranking:
    """Rank the terms of a graph using the standard random walk."""
    if should_use_blocks(graph):
        return _rank_by_block_walk(graph, settings)
    state, traces = run_walks(
        graph.transition(), {"score": Walk.uniform(graph, settings)}
    )
    return Ranking(graph, state, traces["score"])


def _rank_by_block_walk(graph: TripleGraph, settings: RankSettings) -> Ranking:
    damping = settings.damping
    start = initial_score(graph.n_triples, graph.n_terms)
    restart = restart_score(damping, graph.n_terms)

    def init_scores(terms: Terms) -> StepResult:
        score = np.full(len(terms.id), start)
        return StepResult([score], [score])

    def update_scores(
        terms: Terms, state: np.ndarray, received: np.ndarray
    ) -> StepResult:
        score = restart + damping * received[0]
        return StepResult(
            [score], [score], [np.square(score - state[0]).sum(), score.sum()]
        )

    trace: list[Step] = []
    with in_blocks(graph) as blocks:
        blocks.start(init_scores)
        while not trace or not settings.ends_with(trace[-1]):
            start_time = time.perf_counter()
            squared_delta, total = blocks.advance(update_scores, n_sums=2)
            elapsed = time.perf_counter() - start_time
            trace.append(
                settings.record(
                    len(trace) + 1, math.sqrt(squared_delta), total, elapsed
                )
            )
        return BlockRanking(graph, blocks.terms(score=0), trace, blocks)


def run_walks(
    transition: TransitionMatrix,
    walks: Mapping[str, Walk],
    first_step: int = 1,
    after_step: Callable[[DataFrame, Traces], None] | None = None,
) -> tuple[SizedFrame, Traces]:
    """Run several walks over the same edges at once, with one score column named after each walk.

    The walks share every scan and shuffle, but each checks convergence on the L2 norm of its own
    score change, and its scores are frozen once it stops. ``after_step`` is called with the state
    after each iteration; that DataFrame is only valid during the call.
    """
    columns = [walk.start.alias(name) for name, walk in walks.items()]
    columns += [walk.restart.alias(f"{name}_restart") for name, walk in walks.items()]
    traces: Traces = {name: [] for name in walks}
    with propagating(transition, *columns) as propagation:
        run_step = _build_step_function(propagation, walks)
        for iteration in count(first_step):
            steps = run_step(iteration)
            for name, step in steps.items():
                traces[name].append(step)
            if after_step and steps:
                after_step(propagation.state, traces)
            active_walks = {
                n: walks[n]
                for n, s in steps.items()
                if not walks[n].settings.ends_with(s)
            }
            if not active_walks:
                return propagation.result(), traces
            if len(active_walks) < len(steps):
                run_step = _build_step_function(propagation, active_walks)


def _build_step_function(
    propagation: Propagation, walks: Mapping[str, Walk]
) -> Callable[[int], dict[str, Step]]:
    """Build the update expressions once and return a function that runs a single iteration."""
    receive = propagation.receiver(
        {f"{name}_in": Message(F.col(name), w.weight) for name, w in walks.items()}
    )
    columns = {name: F.col(name) for name in propagation.state.columns}
    metrics = {}
    for name, walk in walks.items():
        score = F.col(f"{name}_restart") + walk.settings.damping * F.col(f"{name}_in")
        columns[name] = score.alias(name)
        metrics[f"{name}_squares"] = F.sum(
            F.pow(F.col(name) - F.col(f"{name}_before"), 2)
        )
        metrics[f"{name}_total"] = F.sum(name)
    previous_scores = [F.col(name).alias(f"{name}_before") for name in walks]

    def run_step(iteration: int) -> dict[str, Step]:
        start_time = time.perf_counter()
        next_state = receive().select(*columns.values(), *previous_scores)
        sums = propagation.advance(
            next_state, drop=[f"{name}_before" for name in walks], **metrics
        )
        if not propagation.checkpoint.count:
            return {}
        elapsed = time.perf_counter() - start_time
        return {
            name: walk.settings.record(
                iteration,
                math.sqrt(sums[f"{name}_squares"]),
                sums[f"{name}_total"],
                elapsed,
            )
            for name, walk in walks.items()
        }

    return run_step


def build_matrix_transition(
    cells: DataFrame, normalize: bool
) -> tuple[TransitionMatrix, int]:
    """Return the transition matrix and node count for distinct ``(i, j, val)`` cells.

    Each cell is an edge from ``i`` to ``j``. With ``normalize``, each row is divided by its sum.
    """
    checkpoint = materialize(cells)
    edges = checkpoint.rows.select(
        F.stack(
            F.lit(2), "i", "j", "val", F.lit(0.0), "j", "i", F.lit(0.0), "val"
        ).alias("id", "other", "weight", "back_weight")
    )
    out_weight = F.sum("weight") if normalize else F.lit(1.0)
    nodes = materialize(
        edges.groupBy("id").agg(
            F.count("*").alias("degree"), out_weight.alias("out_weight")
        )
    )
    return (
        TransitionMatrix(nodes.rows, edges, 2 * checkpoint.count, symmetric=False),
        nodes.count,
    )


def power_iteration(
    cells: DataFrame,
    settings: RankSettings = DEFAULT_SETTINGS,
    initial_vector: DataFrame | None = None,
) -> DataFrame:
    """Run power iteration on a weighted adjacency matrix and return ``(i, score, iterations)``.

    Only positive cells are used, and rows are normalized to sum to 1. The scores of dangling nodes
    are not redistributed. ``initial_vector`` is a sparse vector ``(i, val)`` with distinct indices
    and defaults to the uniform distribution.
    """
    positive_cells = sum_duplicate_cells(cells.filter(is_finite("val"))).filter(
        F.col("val") > 0
    )
    transition, n_nodes = build_matrix_transition(positive_cells, normalize=True)
    if initial_vector is None:
        initial_vector = constant_vector(
            transition.nodes.select(F.col("id").alias("i")), 1 / max(1, n_nodes)
        )
    restart = F.lit(restart_score(settings.damping, n_nodes))
    walk = Walk(F.coalesce("start", F.lit(0.0)), restart, settings)
    seeded_transition = transition.with_values(
        initial_vector.select(F.col("i").alias("id"), F.col("val").alias("start"))
    )
    state, traces = run_walks(seeded_transition, {"score": walk})
    return state.rows.select(
        F.col("id").alias("i"), "score", F.lit(len(traces["score"])).alias("iterations")
    )
