"""Test the random walk, its limit and PageRank against known values and the dense model."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from kgrank.operators.graph import build_graph
from kgrank.operators.ranking import RankSettings
from kgrank.operators.walk import rank_by_walk
from kgrank.queries import rankings
from kgrank.session import MAX_HUBS, MIN_HUB_DEGREE
from kgrank.sources.tables import SCHEMAS
from tests.comparing import assert_rows
from tests.model import DenseGraph
from tests.samples import EDGE_CASE_TABLES, TWO_TRIPLES, random_triples
from tests.settings import overriding

THREE_STEPS = RankSettings(max_steps=3)


def assert_ranking(ranking, expected):
    assert ranking.iterations == len(expected.deltas)
    assert ranking.trace[-1].delta == pytest.approx(expected.deltas[-1], rel=1e-6)
    assert_rows(ranking.terms().select("term", "score"), expected.terms.items())
    triples = [(*triple, score) for triple, score in expected.triples.items()]
    assert_rows(ranking.triples().select("s", "p", "o", "score"), triples)


def test_walk_on_two_triples_matches_known_scores(table):
    ranking = rank_by_walk(build_graph(table(TWO_TRIPLES), keep_text=True))
    scores = dict(ranking.terms().collect())
    assert (ranking.iterations, ranking.converged) == (26, True)
    assert scores["<urn:a>"] == pytest.approx(0.309852824, abs=1e-9)
    assert scores['"x"'] == pytest.approx(0.169926412, abs=1e-9)
    assert_rows(ranking.triples().select("score"), [(0.494779236,)] * 2, rel=1e-8)


def test_reports_non_convergence_at_max_steps(table):
    ranking = rank_by_walk(build_graph(table(TWO_TRIPLES)), RankSettings(max_steps=1))
    assert (ranking.iterations, ranking.converged) == (1, False)
    assert dict(ranking.terms().collect())["<urn:a>"] == pytest.approx(
        0.110952381, abs=1e-9
    )


@pytest.mark.parametrize("min_degree, max_hubs", [(0, 1000), (3, 1000), (0, 4), (0, 0)])
def test_hub_selection_does_not_affect_scores(spark, table, min_degree, max_hubs):
    rows = random_triples(seed=1)
    with overriding(
        spark, {MIN_HUB_DEGREE.key: str(min_degree), MAX_HUBS.key: str(max_hubs)}
    ):
        ranking = rank_by_walk(build_graph(table(rows), keep_text=True), THREE_STEPS)
    assert_ranking(ranking, DenseGraph(rows).walk(max_steps=3))


@pytest.mark.parametrize("keep_text", [False, True])
def test_hash_collisions_do_not_merge_terms(table, either_size, keep_text):
    rows = random_triples(seed=2)
    ranking = rank_by_walk(
        build_graph(table(rows), keep_text, hash_bits=3), THREE_STEPS
    )
    assert_rows(ranking.terms(), DenseGraph(rows).walk(max_steps=3).terms.items())


def test_long_adjacency_lists_are_split_without_losing_edges(spark):
    n = 40_000
    leaf = F.col("id").cast("string")
    star_graph = (
        spark.range(n).select(F.lit("<s>"), F.lit("<p>"), leaf).toDF("s", "p", "o")
    )
    with overriding(spark, {MAX_HUBS.key: "0"}):
        scores = rank_by_walk(
            build_graph(star_graph), RankSettings(max_steps=1)
        ).terms()
    initial_score = n / ((n + 2) * (2 * n + 2))
    expected = 0.15 / (n + 2) + 0.85 * initial_score * (n + 2) / 3
    assert_rows(scores.filter(F.col("term") == "<s>"), [("<s>", expected)])


def test_trace_records_every_step(spark, odd_tables):
    model = DenseGraph(EDGE_CASE_TABLES["triples"])
    expected = [
        (step, delta, 1 - 0.85**step * model.n / (model.t + model.n), delta <= 1e-3)
        for step, delta in enumerate(model.walk().deltas, start=1)
    ]
    assert_rows(rankings.convergence_trace(spark, odd_tables).drop("seconds"), expected)


@pytest.mark.parametrize(
    "choice", [{"damping": 1}, {"tolerance": math.nan}, {"max_steps": 0}]
)
def test_invalid_settings_are_rejected(choice):
    with pytest.raises(ValueError):
        RankSettings(**choice)
