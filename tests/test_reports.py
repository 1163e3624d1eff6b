"""Test rankings and reports against the dense model and hand-computed results, without SQL."""

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from kgrank.analysis import classes, search, statistics
from kgrank.analysis.search import index_keywords
from kgrank.operators.ranking import RankSettings
from kgrank.operators.walk import power_iteration
from kgrank.plans.checkpoints import measure
from kgrank.queries import insights, rankings, stored_scores
from kgrank.session import run_concurrently
from kgrank.sources.tables import MATRIX_SCHEMA
from tests.comparing import assert_rows
from tests.model import DenseGraph
from tests.samples import SOCIAL_GRAPH_TRIPLES, EDGE_CASE_TABLES, write_tables

ROWS = EDGE_CASE_TABLES["triples"]
SCORED_TRIPLES_SCHEMA = "s string, p string, o string, score double"


@pytest.fixture(scope="module")
def of_odd_tables(spark, odd_tables):
    """Return each query's collected result on the edge-case tables, keyed by query.

    The queries run concurrently because each is a sequence of small Spark jobs.
    """
    queries = (
        rankings.topic_rank,
        rankings.rank_each_dataset,
        rankings.rank_drift,
        rankings.duplicate_effect,
        insights.compare_rankers,
        insights.coverage_subgraph,
        stored_scores.class_importance_rollup,
    )
    tasks = (
        lambda query=query: query(spark, odd_tables).collect() for query in queries
    )
    return dict(zip(queries, run_concurrently(spark, *tasks)))


def round_score(score):
    return float(f"{score:.8e}")


def test_topic_rank_restarts_at_valid_seed_terms(of_odd_tables):
    model, expected = DenseGraph(ROWS), []
    for topic, weights in {
        "cats": {"<Cat>": 0.8, "<d>": 0.2},
        "names": {"<name>": 1.0},
    }.items():
        scores = restart = np.array([weights.get(term, 0.0) for term in model.terms])
        delta = math.inf
        while delta > 1e-3:
            prev_scores, scores = (
                scores,
                0.15 * restart + 0.85 * scores @ model.f @ model.w,
            )
            delta = np.linalg.norm(scores - prev_scores)
        expected += [
            (topic, *term_score) for term_score in zip(model.terms, scores.tolist())
        ]
    assert_rows(of_odd_tables[rankings.topic_rank], expected)


def test_each_dataset_is_ranked_independently(of_odd_tables):
    triples_by_dataset = defaultdict(list)
    expected = []
    for *triple, dataset in ROWS:
        if None not in triple:
            triples_by_dataset[dataset].append(triple)
    for dataset, triples in triples_by_dataset.items():
        walk = DenseGraph(triples).walk()
        expected += [
            (dataset, *term_score, len(walk.deltas))
            for term_score in walk.terms.items()
        ]
    assert_rows(of_odd_tables[rankings.rank_each_dataset], expected)


def test_rank_drift_compares_scores_before_and_after_change_feed(of_odd_tables):
    changed_triples = {
        SOCIAL_GRAPH_TRIPLES[0],
        SOCIAL_GRAPH_TRIPLES[4],
        ("_:n", "<name>", '"\\u0041"'),
    }
    unchanged_rows = [row for row in ROWS if row[:3] not in changed_triples]
    old = DenseGraph(ROWS).walk().terms
    new = (
        DenseGraph(
            [*unchanged_rows, SOCIAL_GRAPH_TRIPLES[0], ("<new>", "<knows>", "<new>")]
        )
        .walk()
        .terms
    )
    ratios = {term: new[term] / old[term] for term in old.keys() & new.keys()}
    expected = [
        (term, old.get(term), new.get(term), ratios.get(term)) for term in old | new
    ]
    assert_rows(of_odd_tables[rankings.rank_drift], expected)


def test_duplicate_effect_compares_raw_and_deduplicated_scores(of_odd_tables):
    raw = DenseGraph(ROWS).walk().terms
    distinct = DenseGraph({r[:3] for r in ROWS}).walk().terms
    expected = [
        (term, raw[term], distinct[term], raw[term] / distinct[term]) for term in raw
    ]
    assert_rows(of_odd_tables[rankings.duplicate_effect], expected)


def test_ranker_correlation_uses_average_ranks_for_ties(of_odd_tables):
    def compute_average_ranks(result):
        scores = np.array([round_score(score) for score in result.terms.values()])
        return [
            (scores < score).sum() + (scores == score).sum() / 2 for score in scores
        ]

    model = DenseGraph(ROWS)
    spearman = float(
        np.corrcoef(
            compute_average_ranks(model.walk()), compute_average_ranks(model.pagerank())
        )[0, 1]
    )
    assert_rows(of_odd_tables[insights.compare_rankers], [(model.n, spearman, model.n)])


def test_coverage_subgraph_selects_top_triples_covering_half_of_total_score(
    of_odd_tables,
):
    scores = DenseGraph(ROWS).walk().triples
    coverage = 0.0
    expected = []
    for triple in sorted(
        scores, key=lambda triple: (-round_score(scores[triple]), triple)
    ):
        if coverage < 0.5:
            coverage += scores[triple] / sum(scores.values())
            expected.append((*triple, scores[triple], coverage))
    assert_rows(of_odd_tables[insights.coverage_subgraph], expected)


def test_class_rollup_counts_members_once_per_ancestor(of_odd_tables):
    # <a> and <b> score 2 each. Both are members of <Cat>, as is <Cat> itself; <c> is only an <Animal>.
    totals = {"<Cat>": (3, 3), "<Pet>": (2, 3), "<Animal>": (1, 4), "<Being>": (0, 4)}
    expected = [(name, *counts, 4.0) for name, counts in totals.items()]
    assert_rows(of_odd_tables[stored_scores.class_importance_rollup], expected)


def test_ancestor_closure_of_deep_hierarchy_uses_few_joins(table, monkeypatch):
    join_calls = []
    original_chained = classes._chained
    monkeypatch.setattr(
        classes,
        "_chained",
        lambda *args: join_calls.append(1) or original_chained(*args),
    )
    parents = table(
        [(str(n), str(n + 1)) for n in range(30)], "class_term string, parent string"
    )
    closure = classes.compute_ancestor_closure(
        table([("0",), ("28",)], "stated string"), measure(parents)
    )
    assert_rows(
        closure.rows,
        [
            (str(start), str(ancestor))
            for start in (0, 28)
            for ancestor in range(start, 31)
        ],
    )
    assert len(join_calls) == 10


def test_power_iteration_matches_hand_computed_scores(table):
    # Node 0 transitions to node 1 with probability 1/4 and otherwise to node 2, a dangling node.
    cells = table(
        [(0, 1, 1.0), (0, 2, 1.0), (0, 2, 2.0), (1, 0, 5.0), (2, 0, -1.0)],
        MATRIX_SCHEMA,
    )
    settings = RankSettings(damping=0.5, max_steps=2)
    expected = [(0, 13 / 48, 2), (1, 10 / 48, 2), (2, 14 / 48, 2)]
    assert_rows(power_iteration(cells, settings), expected)
    single_start_result = power_iteration(
        cells, settings, table([(0, 1.0)], "i bigint, val double")
    )
    assert_rows(single_start_result, [(0, 15 / 48, 2), (1, 9 / 48, 2), (2, 11 / 48, 2)])


def test_concentration_of_equal_and_unequal_scores(table):
    rows = [(0, 2.0)] * 200 + [
        (1, 1.0),
        (1, 1.0),
        (1, 2.0),
        (1, 6.0),
        (1, 0.0),
        (1, -3.0),
    ]
    result = statistics.compute_score_concentration(
        table(rows, "run_no int, score double")
    )
    assert_rows(result, [(0, 200, 2.0, 0.0, 0.01), (1, 4, 2.5, 0.4, 0.6)])


def test_keyword_index_is_written_in_sorted_order(table, tmp_path):
    rows = [
        ("<a>", "<name>", r'"Red red\nFox"@en'),
        ("<a>", "<note>", '"red"^^<type>'),
        *[("<b>", "<name>", '"RED 2é"')] * 2,
        ("<b>", "<sees>", "<red>"),
        ("<b>", "<note>", '"unclosed'),
    ]
    first, second, third, *_ = DenseGraph(rows).walk(max_steps=2).triples.values()
    index_keywords(table(rows), f"{tmp_path}/index", RankSettings(max_steps=2))
    parts = map(pq.read_table, sorted(tmp_path.glob("index/part-*")))
    assert [tuple(row.values()) for part in parts for row in part.to_pylist()] == [
        ("2é", "<b>", 1, pytest.approx(third)),
        ("fox", "<a>", 1, pytest.approx(first)),
        ("red", "<a>", 2, pytest.approx(first + second)),
        ("red", "<b>", 1, pytest.approx(third)),
    ]


def test_paths_are_ranked_by_geometric_mean_of_triple_scores(table):
    triples = [("x", "by", "m", 1.0), ("y", "by", "m", 4.0), ("w", "by", "m", 1.0)]
    triples += [("m", "in", "A", 4.0), ("m", "in", "m", 9.0), ("z", "by", "n", 9.0)]
    result = search.rank_paths(
        table(triples, SCORED_TRIPLES_SCHEMA), "work", {"maker": "by", "land": "in"}
    )
    paths_to_a = [
        ("y", "m", "A", 4.0, 1),
        ("w", "m", "A", 2.0, 2),
        ("x", "m", "A", 2.0, 3),
    ]
    paths_to_m = [
        ("y", "m", "m", 6.0, 1),
        ("w", "m", "m", 3.0, 2),
        ("x", "m", "m", 3.0, 3),
    ]
    assert_rows(result, paths_to_a + paths_to_m)
