"""Tests for connected components and alias merging."""

import random

from kgrank.operators.components import find_link_components
from kgrank.queries import rankings
from kgrank.sources.tables import SCHEMAS
from tests.comparing import assert_rows
from tests.model import DenseGraph, connected_components
from tests.samples import EDGE_CASE_TABLES, SAME_AS, TYPE


def drop_null_triples(rows):
    return [tuple(row[:3]) for row in rows if None not in row[:3]]


def expected_components(rows):
    nodes = {term for s, _, o in rows for term in (s, o) if not term.startswith('"')}
    edges = [(s, o) for s, p, o in rows if p != TYPE and s in nodes and o in nodes]
    return [
        (term, min(members), len(members))
        for term, members in connected_components(nodes, edges).items()
    ]


def test_components_of_long_chain_star_and_random_edges(table, either_size):
    rng = random.Random(0)
    rows = [(f"<chain{n}>", "<p>", f"<chain{n + 1}>") for n in range(1500)]
    rows += [(f"<ray{n}>", "<p>", "<star>") for n in range(1000)]
    rows += [
        (f"<{rng.randrange(900)}>", "<p>", f"<{rng.randrange(900)}>")
        for _ in range(500)
    ]
    assert_rows(find_link_components(table(rows)), expected_components(rows))


def test_ranking_with_merged_aliases(spark, odd_tables, either_size):
    rows = drop_null_triples(EDGE_CASE_TABLES["triples"])
    alias_edges = [
        (s, o) for s, p, o in rows if p == SAME_AS and '"' not in (s[:1], o[:1])
    ]
    components = connected_components(
        {term for row in rows for term in row}, alias_edges
    )
    merged_rows = [
        [min(components[term]) for term in row] for row in rows if row[1] != SAME_AS
    ]
    scores = DenseGraph(merged_rows).walk().terms
    expected = [(term, score, len(components[term])) for term, score in scores.items()]
    assert_rows(rankings.merge_aliases_rank(spark, odd_tables), expected)
