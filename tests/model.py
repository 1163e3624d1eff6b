"""Brute-force reference rankers that implement the definitions directly with dense matrices."""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple

import numpy as np


class Result(NamedTuple):
    terms: dict[str, float]
    triples: dict[tuple, float]
    triple_nodes: dict[tuple, float]
    deltas: list[float]


class DenseGraph:
    def __init__(self, rows: Iterable[Sequence]) -> None:
        triple_counts = Counter(tuple(row[:3]) for row in rows if None not in row[:3])
        self.triples = list(triple_counts)
        self.terms = sorted({term for triple in triple_counts for term in triple})
        incidence = np.array(
            [
                [n * t.count(term) for term in self.terms]
                for t, n in triple_counts.items()
            ]
        )
        self.w = incidence / incidence.sum(axis=1, keepdims=True)
        self.f = (incidence / incidence.sum(axis=0)).T
        self.t, self.n = incidence.shape
        self.start = self.t / (self.n * (self.t + self.n))

    def walk(
        self, damping: float = 0.85, tolerance: float = 1e-3, max_steps: int = 1000
    ) -> Result:
        return self._iterate(self.f @ self.w, damping, tolerance, max_steps)

    def pagerank(
        self, damping: float = 0.85, tolerance: float = 1e-3, max_steps: int = 1000
    ) -> Result:
        blocks = [
            [np.zeros((self.t, self.t)), self.w],
            [self.f, np.zeros((self.n, self.n))],
        ]
        return self._iterate(np.block(blocks), damping, tolerance, max_steps)

    def limit(self, damping: float = 0.85) -> dict[str, float]:
        coefficients = np.eye(self.n) - damping * (self.f @ self.w).T
        scores = np.linalg.solve(coefficients, np.full(self.n, (1 - damping) / self.n))
        return dict(zip(self.terms, scores.tolist()))

    def _iterate(
        self, transitions: np.ndarray, damping: float, tolerance: float, max_steps: int
    ) -> Result:
        scores = np.full(len(transitions), self.start)
        deltas = []
        while not deltas or (deltas[-1] > tolerance and len(deltas) < max_steps):
            prev_scores = scores
            scores = damping * scores @ transitions + (1 - damping) / self.n
            deltas.append(float(np.linalg.norm(scores - prev_scores)))
        term_scores = scores[-self.n :]
        return Result(
            dict(zip(self.terms, term_scores.tolist())),
            dict(zip(self.triples, (term_scores @ self.f).tolist())),
            dict(zip(self.triples, scores[: -self.n].tolist())),
            deltas,
        )


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
