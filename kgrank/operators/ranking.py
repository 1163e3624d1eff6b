"""Settings, iteration trace and result types shared by all rankers."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Generic, NamedTuple, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgrank.operators.graph import Graph
from kgrank.operators.scores import (
    TOP_K,
    top_k_with_ties,
    filter_above_mean_with_stats,
    top,
)
from kgrank.plans.checkpoints import SizedFrame

DAMPING = 0.85
TOLERANCE = 1e-3
MAX_STEPS = 1000

AnyGraph = TypeVar("AnyGraph", bound=Graph)

_LOG = logging.getLogger(__name__)


class NotConvergedError(ArithmeticError):
    """Raised when a run that must meet an error bound hits the step limit before converging."""


class Step(NamedTuple):
    """Metrics for one iteration, including the change in scores and their resulting sum."""

    step: int
    delta: float
    total: float
    converged: bool
    seconds: float


@dataclass(frozen=True)
class RankSettings:
    """Ranker settings. A run stops once the delta is at most ``tolerance``, or at ``max_steps``."""

    damping: float = DAMPING
    tolerance: float = TOLERANCE
    max_steps: int = MAX_STEPS

    def __post_init__(self) -> None:
        if not 0 < self.damping < 1:
            raise ValueError("damping must lie between 0 and 1")
        if not self.tolerance >= 0 or self.max_steps < 1:
            raise ValueError(
                "tolerance must not be negative, and max_steps must be at least 1"
            )

    def record(
        self, iteration: int, delta: float, total: float, seconds: float
    ) -> Step:
        """Validate and log a completed iteration, and check it for convergence."""
        if not math.isfinite(total) or math.isnan(delta):
            raise ArithmeticError(f"Scores are no longer finite after step {iteration}")
        _LOG.info(
            "Step %d: delta %.3g, total %.9g, %.1f s", iteration, delta, total, seconds
        )
        return Step(iteration, delta, total, delta <= self.tolerance, seconds)

    def ends_with(self, step: Step) -> bool:
        """Return whether the run should stop after this step."""
        return step.converged or step.step >= self.max_steps


DEFAULT_SETTINGS = RankSettings()


@dataclass(frozen=True)
class Ranking(Generic[AnyGraph]):
    """The final ``state`` of a graph's terms, including ``score``, and the iteration trace."""

    graph: AnyGraph
    state: SizedFrame
    trace: Sequence[Step]

    @property
    def iterations(self) -> int:
        """The last iteration number, or 0 for an empty graph."""
        return self.trace[-1].step if self.trace else 0

    @property
    def converged(self) -> bool:
        """False if the run hit the step limit before converging."""
        return not self.trace or self.trace[-1].converged

    @property
    def total(self) -> float:
        """The sum of all term scores."""
        return self.trace[-1].total if self.trace else 0.0

    def require_converged(self) -> Ranking[AnyGraph]:
        """Return this ranking, or raise ``NotConvergedError`` if it did not converge."""
        if not self.converged:
            last_step = self.trace[-1]
            raise NotConvergedError(
                f"Scores had settled only to {last_step.delta} by step {last_step.step}"
            )
        return self

    def terms(self, normalized: bool = False) -> DataFrame:
        """Return every term with its ``score`` and, optionally, its fraction of the total score."""
        columns = ["id", "score"]
        if normalized:
            columns.append((F.col("score") / self.total).alias("normalized"))
        return self.graph.label_terms(self.state.project(*columns))

    def leading_terms(self, k: int) -> DataFrame:
        """Return the top ``k`` terms, including ties. Labels are joined after filtering."""
        return self.graph.label_terms(
            top_k_with_ties(self.state.project("id", "score"), k)
        )

    def best_terms(self, k: int = TOP_K) -> DataFrame:
        """Return the top ``k`` terms in rank order, breaking ties by ascending term."""
        return top(self.leading_terms(k), ["term"], k)

    def triples(self) -> DataFrame:
        """Return every distinct triple with the ``score`` propagated from its terms."""
        return self.graph.label_triples(self.encoded_triples())

    def encoded_triples(self) -> DataFrame:
        """Return triple scores keyed by graph IDs, which are much cheaper to shuffle than text."""
        return self.graph.spread(self.state, score=F.col("score"))

    def salient_terms(self) -> tuple[DataFrame, float]:
        """Return terms scoring above the mean, and the mean. Only those terms are labelled."""
        above_mean, mean = filter_above_mean_with_stats(
            self.state.rows.select("id", "score"), is_stored=True
        )
        return self.graph.label_terms(above_mean), mean

    def salient_triples(self) -> tuple[DataFrame, float]:
        """Return triples scoring above the mean, and the mean. Only those triples are labelled."""
        above_mean, mean = filter_above_mean_with_stats(self.encoded_triples())
        return self.graph.label_triples(above_mean), mean


def initial_score(n_triples: int, n_terms: int) -> float:
    """Return the initial score of every node, for both the random walk and PageRank."""
    return n_triples / (n_terms * (n_triples + n_terms)) if n_terms else 0.0


def restart_score(damping: float, n_terms: int) -> float:
    """Return the score that every node receives per iteration from random restarts."""
    return (1 - damping) / max(1, n_terms)


def trace_to_dataframe(spark: SparkSession, trace: Sequence[Step]) -> DataFrame:
    """Convert an iteration trace to a DataFrame with one column per ``Step`` field."""
    types = [pa.int32(), pa.float64(), pa.float64(), pa.bool_(), pa.float64()]
    schema = pa.schema(list(zip(Step._fields, types)))
    return spark.createDataFrame(
        pa.Table.from_pylist([s._asdict() for s in trace], schema)
    )
